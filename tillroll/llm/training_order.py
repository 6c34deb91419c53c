"""Token shards in training order: a keyed permutation gives every sequence its slot.

All documents, each closed by an end token, form one stream that is cut into sequences of equal length.  A Feistel network
with a secret key permutes the sequence numbers: it mixes the halves of a number, so it is one-to-one on a power of four,
and numbers that land beyond the last sequence are sent through again until they land inside (cycle-walking).  The result is
a shuffle of the whole corpus that no one has to store: any slot's sequence, and any sequence's slot, is computed.

Slots are written in ranges, one shard file each.  Every sequence takes the same number of bytes, so a trainer reads files
from front to back, and resumes at slot n by seeking to a known byte.

The documents are tokenised once into a stored table; the only shuffle moves each piece to its shard.  A shard's content is
fixed by the input and the key, and it appears under its name only when complete, so repeated tasks do no harm.

Defined results: a null or empty text is the end token alone.  Repeated rows take their places in the stream like any
others.  The last sequence is filled up with end tokens.  An empty table writes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from tillroll.llm.common import measured
from tillroll.llm.files import storage
from tillroll.llm.tokens import encode

ROUNDS = 4
PLACES = ["start", "length", "slot", "offset", "shard"]


@dataclass(frozen=True)
class Layout:
    """How sequences lie in the shards of ``folder``; all that is needed to read them."""

    folder: str
    sequences: int
    length: int = 2048
    per_shard: int = 16_384
    key: int = 0
    dtype: str = "<u2"

    def shard(self, number: int) -> str:
        return f"{self.folder}/shard-{number:06d}.tokens"

    @property
    def half(self) -> int:
        return max(1, ((self.sequences - 1).bit_length() + 1) // 2)

    def _network(self, numbers: np.ndarray, rounds: range) -> np.ndarray:
        mask, shift = np.uint64((1 << self.half) - 1), np.uint64(self.half)
        left, right = numbers >> shift, numbers & mask
        for number in rounds:
            mixed = right + np.uint64((self.key * ROUNDS + number + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
            for by in (30, 27, 31):
                mixed = (mixed ^ mixed >> np.uint64(by)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ mixed >> np.uint64(20) & mask
        return right << shift | left  # halves swapped, so that the same network in reverse order undoes it

    def _walk(self, numbers: np.ndarray, rounds: range) -> np.ndarray:
        result = self._network(numbers.astype(np.uint64), rounds)
        while (beyond := result >= self.sequences).any():
            result[beyond] = self._network(result[beyond], rounds)
        return result.astype(np.int64)

    def slots(self, sequences: np.ndarray) -> np.ndarray:
        return self._walk(sequences, range(ROUNDS))

    def sequences_at(self, slots: np.ndarray) -> np.ndarray:
        return self._walk(slots, range(ROUNDS - 1, -1, -1))

    def read(self, first: int, count: int) -> np.ndarray:
        """Sequences of ``count`` slots from ``first`` on, a row each."""
        rows, stride = [], self.length * np.dtype(self.dtype).itemsize
        while count > 0 and first < self.sequences:
            shard, at = divmod(first, self.per_shard)
            some = min(count, self.per_shard - at, self.sequences - first)
            files, path = storage(self.shard(shard))
            with files.open_input_file(path) as file:
                file.seek(at * stride)
                rows.append(np.frombuffer(file.read(some * stride), self.dtype))
            first, count = first + some, count - some
        return np.concatenate([np.zeros(0, self.dtype), *rows]).reshape(-1, self.length)


def token_stream(documents: DataFrame, folder: str, tokenizer_file: str, end_token: int, key: str = "doc_id",
                 text: str = "text", dtype: str = "<u2") -> DataFrame:
    """Stores and returns ``key``, ``first`` (place of the document's first token in the stream) and ``ids`` (bytes)."""
    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, bounds = encode(tokenizer_file, batch.column(1), end_token)
            if len(ids) and ids.max() > np.iinfo(dtype).max:
                raise ValueError(f"token ids do not fit {dtype}")
            data, width = ids.astype(dtype).tobytes(), np.dtype(dtype).itemsize
            yield pa.RecordBatch.from_pydict({
                key: batch.column(0), "part": pa.array(np.full(len(batch), part, np.int64)),
                "first": pa.array(bounds[:-1] + seen),
                "ids": pa.array([data[a * width:b * width] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())})
            seen += len(ids)

    kind = documents.schema[key].dataType.simpleString()
    documents.select(key, F.col(f"`{text}`").cast("string")).mapInArrow(
        tokenised, f"`{key}` {kind}, part bigint, first bigint, ids binary").write.option(
        "compression", "zstd").parquet(f"{folder}/stream")
    stored = documents.sparkSession.read.parquet(f"{folder}/stream")
    width = np.dtype(dtype).itemsize
    sizes = stored.groupBy("part").agg(F.max(F.col("first") + F.octet_length("ids") / width).cast("long").alias("size"))
    before = measured(sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before")))
    return stored.join(before, "part").select(key, (F.col("first") + F.col("before")).alias("first"), "ids")


def write_shards(documents: DataFrame, folder: str, tokenizer_file: str, end_token: int, secret: int = 0,
                 key: str = "doc_id", text: str = "text", length: int = 2048,
                 per_shard: int = 16_384) -> tuple[Layout, DataFrame]:
    """Writes all documents as shards below ``folder``, a new one; returns the layout and where each piece lies.

    The pieces have ``key``, ``start`` (in the document's ids), ``length``, ``slot``, ``offset`` (in the sequence) and
    ``shard``.  The token stream, stored in between, is removed at the end.
    """
    stream = token_stream(documents, folder, tokenizer_file, end_token, key, text)
    total = stream.agg(F.max(F.col("first") + F.octet_length("ids") / 2)).first()[0] or 0
    layout = Layout(folder, -(-int(total) // length), length, per_shard, secret)
    if not layout.sequences:
        return layout, stream.select(key, *(F.lit(0).cast("long").alias(c) for c in PLACES)).where("false")
    kind = documents.schema[key].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = batch.column(1).to_numpy(zero_copy_only=False)
            sizes = np.array([len(x) // 2 for x in batch.column(2).to_pylist()], np.int64)
            low, high = first // length, (first + sizes - 1) // length
            count = high - low + 1
            row = np.repeat(np.arange(len(batch)), count)
            sequence = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + low[row]
            start = np.maximum(sequence * length, first[row])
            end = np.minimum((sequence + 1) * length, first[row] + sizes[row])
            ids, a, b = batch.column(2).to_pylist(), start - first[row], end - first[row]
            slot, pack = layout.slots(sequence), zstandard.ZstdCompressor().compress
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(a), pa.array(b - a), pa.array(slot),
                 pa.array(start - sequence * length), pa.array(slot // per_shard),
                 pa.array([pack(ids[r][2 * i:2 * j]) for r, i, j in zip(row.tolist(), a.tolist(), b.tolist())], pa.binary())],
                [key, *PLACES, "ids"])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, file, unpack = -1, None, zstandard.ZstdDecompressor().decompress
        for batch in batches:
            offsets, shards, parts = (batch.column(i).to_pylist() for i in (4, 5, 6))
            for offset, shard, data in zip(offsets, shards, parts):
                if shard != number:
                    if file:
                        file.finish()
                    number, file = shard, Shard(layout, shard, end_token)
                file.add(unpack(data), offset)
            yield batch.select([key, *PLACES])
        if file:
            file.finish()

    shards = -(-layout.sequences // per_shard)
    places = ", ".join(f"{c} bigint" for c in PLACES)
    dealt = (stream.mapInArrow(pieces, f"`{key}` {kind}, {places}, ids binary")
             .repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("slot", "offset"))
    done = dealt.mapInArrow(written, f"`{key}` {kind}, {places}").checkpoint()
    files, path = storage(f"{folder}/stream")
    files.delete_dir(path)
    return layout, done


class Shard:
    """A shard file that gets its final name when it is complete."""

    def __init__(self, layout: Layout, number: int, end_token: int) -> None:
        self.files, self.path = storage(layout.shard(number))
        self.waiting = f"{self.path}.{uuid.uuid4().hex}"
        self.files.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.file = self.files.open_output_stream(self.waiting, compression=None)
        self.closing, self.size = np.full(layout.length, end_token, layout.dtype).tobytes(), 0

    def fill(self) -> None:
        """Completes the sequence just written; only the stream's last one is ever short."""
        self.add(self.closing[:-self.size % len(self.closing)], 1)

    def add(self, data: bytes, offset: int) -> None:
        if not offset:
            self.fill()
        self.file.write(data)
        self.size += len(data)

    def finish(self) -> None:
        self.fill()
        self.file.close()
        self.files.move(self.waiting, self.path)
