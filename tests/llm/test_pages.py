"""Web archives and url verdicts, on small pages made up for the tests."""

import gzip

import pytest

from sessionrank.llm import url_filter, warc

PAGES = [(3, "http://a.org/x?q=1", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "no scheme\r\nX: y", None), (4, "http://b", ""), (5, "http://c", "y" * 300_000)]


@pytest.mark.parametrize("least", [0, 5])
def test_archives_give_back_all_pages(spark, tmp_path, least):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2)
    folder = str(tmp_path)
    streams = warc.write_monolithic(warc.with_first_copies(pages, least), folder + "/a")
    found = {r.page_id: r for r in warc.read_pages(warc.normalize(streams, folder + "/b"), folder).collect()}
    for page_id, _, html in PAGES:
        row, payload = found[page_id], (html or "").encode()
        first = {3: 1, 4: 2 if least == 0 else None}.get(page_id)
        assert (row.payload_bytes, row.payload_digest, row.refers_to) == (len(payload), warc.payload_digest(payload), first)
        assert (row.record_type, row.payload) == (("response", payload) if first is None else ("revisit", None))


def test_no_pages_and_damaged_archives(spark, tmp_path):
    folder = str(tmp_path)
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_pages(warc.normalize(warc.write_monolithic(warc.with_first_copies(none), folder), folder), folder).count() == 0
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(warc.record(1, None, b"abc", None, "2000-01-01T00:00:00Z")[:-5]))
    with pytest.raises(Exception, match="ends within a record"):
        warc.normalize(spark.createDataFrame([(folder + "/cut.warc.gz",)], "archive string"), folder)


def test_rules_and_templates(spark):
    rows = [(i, f"http://H.net/{'bad' if i % 2 else 'good'}/{i}/x{i}.html?q#z", i % 2 if i % 3 else None) for i in range(600)]
    rows += [(1000, None, None), (1001, "no scheme", None), (1002, "x://Sub.Example.org/en/12#f", 1), (1003, "http://notexample.org/es/", 0)]
    rows += [(1004, "http://com/de/", None), (1005, "http://" + "/".join("abcdefghijklm"), None), (1006, "http://org?x", None)]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad int")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].verdict == ("block" if i % 2 else "allow") and found[i].rule is None for i in range(600))
    assert (found[0].host, found[0].path, found[1000].host, found[1001].path) == ("h.net", "/good/0/x0.html", "", "")
    rules = {i: (found[i].rule, found[i].verdict) for i in (1002, 1003, 1004)}
    assert rules == {1002: ("example.org/en/1", "block"), 1003: ("org/", "allow"), 1004: ("com/de/", "block")}
    assert found[1006].rule is None
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string, bad int")).count() == 0


def test_clashing_columns_of_pages_are_replaced(spark):
    clash = spark.createDataFrame([(1, "http://a.org/x", 0, "?", "?", "?", "?", "?", "own")], "page_id long, url string, bad int, template string, purity string, rule string, verdict string, host string, labelled string")
    (row,) = url_filter.judge_urls(clash).collect()
    assert (row.host, row.rule, row.verdict, row.labelled) == ("a.org", "org/", "allow", "own") and row.template != "?" and isinstance(row.purity, float)
