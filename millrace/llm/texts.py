"""Helpers for Arrow-batched functions over a text column."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text bytes handled at once, so that arrays derived from them stay small whatever the batch size.
CHUNK_BYTES = 8 << 20


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        ends = byte_offsets(batch.column(column))[1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else byte_offsets(batch.column(column))[0]
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_offsets(texts: pa.Array) -> np.ndarray:
    """Where each text starts in the column's bytes, and where the last one ends."""
    texts = texts.cast(pa.string()) if not pa.types.is_string(texts.type) else texts
    return np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: none) in one array, and each text's bounds in it."""
    offsets = byte_offsets(texts)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def filled(texts: pa.Array) -> pa.Array:
    """The texts with nulls as empty strings."""
    return texts.fill_null("").cast(pa.string())


def word_hashes(lowered: pa.Array, between: str) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word of all texts, in order, and where each text's
    words end. Words are what matches of ``between`` separate."""
    cut = pc.split_pattern_regex(lowered, between)
    words = cut.flatten().dictionary_encode()
    unique = np.array([xxhash.xxh3_64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)
    at = words.indices.to_numpy()
    there = at != words.dictionary.index("").as_py()
    ends = np.concatenate([[0], np.cumsum(there)])[np.asarray(cut.offsets)[1:] - cut.offsets[0].as_py()]
    return unique[at[there]], ends
