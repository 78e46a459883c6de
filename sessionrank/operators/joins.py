"""Joins against per-file or per-key side tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side table (in rows) that is broadcast. Per-file tables hold one
# row of about 100 bytes per landed file (name, header size, five column
# positions, a flag), so this bound keeps a broadcast near 128 MiB.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(side: DataFrame, size_probe: DataFrame | None = None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``side`` for broadcast when it has at most ``max_rows`` rows.

    The rows are counted first (``size_probe`` may be a cheaper frame with the
    same row count, e.g. one that reads fewer columns). Beyond the bound the
    side is left to a shuffle join, where adaptive execution may still
    broadcast it at run time and splits skewed partitions of the other side.
    """
    probe = size_probe if size_probe is not None else side
    rows = probe.limit(max_rows + 1).count()
    return F.broadcast(side) if rows <= max_rows else side
