"""Pack documents into training sequences by power-of-two decomposition.

A document's token count is a sum of powers of two.  Cutting it into pieces of these lengths, the longest being the
sequence length, gives sequences that hold one document each and no padding at all.  Pieces of equal length form a bucket,
from which batches of even shape are drawn.

No document meets another, so packing needs no shuffle: each task cuts the documents it reads.

Defined results: a null or empty text is the end token alone.  Every row is packed by itself, repeated rows too; their
pieces differ in ``sequence_id``.  Long texts are tokenised whole.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.tokens import encode

SEQUENCE_LENGTH = 2048


def binary_lengths(tokens: int, longest: int = SEQUENCE_LENGTH) -> list[int]:
    """Piece lengths of a document: as many of ``longest`` as fit, then the powers of two of the rest, falling."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(documents: DataFrame, tokenizer_file: str, end_token: int, key: str = "doc_id", text: str = "text",
         longest: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``key``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``longest`` is a power of two.  The length names the bucket.  ``with_ids`` adds the token ids.  Sequence ids are
    unique and, for the same files and session settings, the same in every run.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = encode(tokenizer_file, batch.column(1), end_token)
            rows, starts, lengths, sums, pieces = [], [], [], [], []
            for row, (at, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                start = at
                for length in binary_lengths(end - at, longest):
                    piece = ids[start:start + length]
                    rows.append(row)
                    starts.append(start - at)
                    lengths.append(length)
                    sums.append(zlib.crc32(piece.data))
                    if with_ids:
                        pieces.append(piece)
                    start += length
            yield pa.RecordBatch.from_pydict({
                key: batch.column(0).take(pa.array(rows, pa.int64())), "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64()),
                "doc_tokens": pa.array(np.diff(bounds)[np.array(rows, np.int64)], pa.int64()),
                **({"ids": pa.array(pieces, pa.list_(pa.int64()))} if with_ids else {})})

    schema = (f"`{key}` {documents.schema[key].dataType.simpleString()}, start bigint, length bigint, "
              "ids_crc32 bigint, doc_tokens bigint" + ", ids array<bigint>" * with_ids)
    pieces = documents.select(key, F.col(f"`{text}`").cast("string")).mapInArrow(cut, schema)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
