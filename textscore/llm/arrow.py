"""Helpers for functions that `mapInArrow` runs over (id, text) rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once inside a task, so that a worker's memory does not
# depend on how many long texts follow each other.
CHUNK_BYTES = 2_000_000


def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with about `CHUNK_BYTES` bytes of `text` each, with their texts (null: empty)."""
    for rows in text_slices(batches, CHUNK_BYTES):
        yield rows, [t or "" for t in rows.column("text").to_pylist()]


def text_slices(batches: Iterator[pa.RecordBatch], size: int = 3_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about `size` bytes of `text` each, left in Arrow's form."""
    for batch in batches:
        begin = held = 0
        for i, n in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
            held += n or 0
            if held >= size:
                yield batch.slice(begin, i + 1 - begin)
                begin, held = i + 1, 0
        if begin < batch.num_rows:
            yield batch.slice(begin)
