"""Compressed columns, for texts and blocks of values that must cross the network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sessionrank.llm import words


def compressed(values: np.ndarray | bytes) -> bytes:
    return pa.compress(values if isinstance(values, bytes) else values.tobytes(), codec="zstd", asbytes=True)


def decompressed(blob: bytes, size: int) -> bytes:
    return pa.decompress(blob, decompressed_size=size, codec="zstd", asbytes=True)


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the column ``text`` by ``packed`` and its ``size`` in bytes, placed last."""
    for batch in batches:
        for part in words.slices(batch):
            data, offsets = words.text_bytes(part.column("text"))
            packed = [compressed(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            kept = [name for name in part.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*map(part.column, kept), pa.array(packed, pa.binary()), pa.array(np.diff(offsets))],
                names=[*kept, "packed", "size"],
            )


def texts(rows: pa.Table | pa.RecordBatch, packed: str = "packed", size: str = "size") -> pa.Array:
    """The texts of packed rows; a null row is empty."""
    pairs = zip(rows.column(packed).to_pylist(), rows.column(size).to_pylist(), strict=True)
    return pa.array([decompressed(*pair) if pair[1] else b"" for pair in pairs], pa.large_binary()).cast(pa.large_string())
