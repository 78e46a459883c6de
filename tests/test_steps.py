"""Single steps against their SQL statements run in DuckDB."""

import pytest
from table_helpers import rows_of, sql_rows

from sessionrank.plans import steps as P

CASES = [
    ("drop_unused_columns", P.drop_unused_columns, P.DROP_UNUSED_COLUMNS_SQL),
    ("filter_null_keys", P.filter_null_keys, P.FILTER_NULL_KEYS_SQL),
    ("filter_invalid_session", P.filter_invalid_session, P.FILTER_INVALID_SESSION_SQL),
    ("filter_unknown_platform", P.filter_unknown_platform, P.FILTER_UNKNOWN_PLATFORM_SQL),
    ("cast_keys", P.cast_keys, P.CAST_KEYS_SQL),
    ("validate_schema", P.validate_schema, P.VALIDATE_SCHEMA_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_step_matches_sql(spark, data_dir, name, job, sql):
    assert rows_of(job(spark, data_dir)) == sql_rows(data_dir, sql)
