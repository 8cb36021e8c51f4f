"""Training sequences without padding, by powers of two.

A document's tokens are cut into pieces as long as the binary digits of their
number say: as many of the greatest length as fit, then one for each power of two
in the rest. Every piece is a sequence of its own, so none crosses documents, and
sequences of equal length form a bucket from which batches are drawn.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.bpe import codec
from millrace.llm.texts import chunks, filled


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """The lengths of a document's pieces, in order; ``longest`` is a power of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, longest: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per piece: the document's id, ``start`` (its tokens before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id``, ``offset`` (the piece's place in the sequence,
    always 0) and, if asked for, its ``token_ids``.

    Each document ends with the token ``end_id``, so a null or empty text is one
    sequence of one token. Repeated rows and null ids are packed each; other columns
    are not read. Partition the result by ``length`` when writing it, and each folder
    is a bucket.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema[id_col].dataType.simpleString()
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for batch in chunks(batches, limit=2 << 20):
            encoded = [ids + end for ids in bpe.encode(filled(batch.column("text")).to_pylist())]
            lengths = [binary_lengths(len(ids) // 4, longest) for ids in encoded]
            of = np.repeat(np.arange(len(encoded)), [len(x) for x in lengths])
            length = np.array([n for x in lengths for n in x], np.int64)
            start = np.concatenate([np.cumsum([0, *x[:-1]]) for x in lengths])
            pieces = [encoded[d][4 * a : 4 * (a + n)] for d, a, n in zip(of.tolist(), start.tolist(), length.tolist())]
            columns = {
                "id": batch.column("id").take(pa.array(of)), "start": pa.array(start), "length": pa.array(length),
                "ids_crc32": pa.array([zlib.crc32(p) for p in pieces], pa.int64()),
                "doc_tokens": pa.array(np.array([len(ids) // 4 for ids in encoded], np.int64)[of]),
            }
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns["token_ids"] = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(pieces), "<u4").astype(np.int32))
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint" + ", token_ids array<int>" * with_ids
    pieces = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text")).mapInArrow(run, schema)
    return pieces.withColumnRenamed("id", id_col).withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
