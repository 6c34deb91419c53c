"""Which tokens of two tokenizers cover the same text.

Tokenizer A is a byte-level one of the ``tokenizers`` library, B a ``sentencepiece`` model that puts a space before a text;
A gets that space too.  Both report where in the text their tokens lie.  These spans give the ends of all tokens of whole
characters; tokens inside a character, and fallback tokens of single bytes, are placed by their decoded bytes.

Neither tokenizer joins letters across a space, so texts are cut into words, and each distinct word is aligned once per task.
A first pass stores, for stretches of documents, the words by number and the links of each distinct word.  From them follow the
links of the whole corpus by pair of ids, and then the figures of each document.  The most frequent pairs, ``COMMON_PAIRS`` at
most, are sent to all tasks; documents meet the rarer ones in a join.  Only rare pairs are joined, so no key is crowded.

Defined results: texts that are null, empty, or not given back exactly by the tokens of both tokenizers have no tokens; all
their figures are zero and their ``groups_sha256`` is empty.  Long texts are aligned whole.  Every row counts for itself,
repeated rows too.  Other columns do not matter.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm.common import measured
from tillroll.session import fresh_folder

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
MOST_WORDS = 200_000  # kept between stretches; about 60 MB
WORDS_AT_ONCE = 5_000
WORDS_IN_TEXT = 50
STRETCH = 2_000_000  # bytes of text in a stored row, or one longer text
ROW_GROUP = 16 << 20  # bytes; stored rows are large, and readers unpack a row group at once
COMMON_PAIRS = 1 << 18
FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(0x100) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}


class Aligner:
    """Both tokenizers and what is known about the words met so far.

    Word ``i`` has the figures ``figures[:, i]``, the links ``links[link_ends[i]:link_ends[i + 1]]`` and, likewise, a stretch
    of ``groups`` text that ends in a semicolon.  A word that is not given back exactly has no tokens.
    """

    def __init__(self, path_a: str, path_b: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks of an executor already use its cores
        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        alphabet = _byte_alphabet()
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = [bytes(map(alphabet.__getitem__, t)) if alphabet.keys() >= set(t) else b"" for t in tokens]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.lengths_a, self.lengths_b = (np.array([len(x) for x in known]) for known in (self.bytes_a, self.bytes_b))
        self.fallback = np.array([self.b.is_byte(i) for i in range(len(pieces))])
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.shown = [f"{i}{mark}".encode() for mark in ",|;" for i in range(max(len(tokens), len(pieces)))]
        self.lengths_shown = np.array([len(x) for x in self.shown])
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.figures = np.zeros((len(FIGURES), 0), np.int64)
        self.links, self.link_ends = np.zeros(0, np.int64), np.zeros(1, np.int64)
        self.groups, self.group_ends = b"", np.zeros(1, np.int64)

    def ends_a(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and the byte where each token ends, counted through all texts, or None if the tokens do not give them back."""
        ascii_only = all(map(str.isascii, texts))
        found = (self.a.encode_batch_fast if ascii_only else self.a.encode_batch)(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(x.ids for x in found), np.int64)
        if b"".join(map(self.bytes_a.__getitem__, ids.tolist())) != "".join(texts).encode():
            return None
        if ascii_only:  # every character is one byte, so a token is as long as its span
            return ids, np.cumsum(self.lengths_a[ids])
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        byte_at = np.append(0, np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)))
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(x.offsets for x in found)), np.int64).reshape(-1, 2)
        first = np.append(0, np.cumsum([len(text) for text in texts[:-1]], dtype=np.int64))
        spans += np.repeat(first, [len(x) for x in found])[:, None]
        whole = np.append(spans[1:, 0] >= spans[:-1, 1], True)  # else the next token begins in the same character
        return ids, np.where(whole, byte_at[spans[:, 1]], np.cumsum(self.lengths_a[ids]))

    def ends_b(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        inner = [text[1:] for text in texts]  # the tokenizer adds the space itself
        if all(map(str.isascii, texts)):
            ids = np.concatenate(self.b.encode(inner, return_type="numpy", num_threads=1)).astype(np.int64)
            exact = b"".join(map(self.bytes_b.__getitem__, ids.tolist())) == "".join(texts).encode()
            return (ids, np.cumsum(self.lengths_b[ids])) if exact else None
        found = [x.pieces for x in self.b.encode(inner, return_type="proto", num_threads=1)]
        ids, ends = np.array([(piece.id, piece.end) for x in found for piece in x], np.int64).reshape(-1, 2).T
        if b"".join(map(self.bytes_b.__getitem__, ids.tolist())) != "".join(texts).encode():
            return None
        first = np.append(0, np.cumsum([len(text.encode()) for text in texts[:-1]], dtype=np.int64))
        spans = ends + 1 + np.repeat(first, [len(x) for x in found])  # the added space has no span
        return ids, np.where(self.fallback[ids], np.cumsum(self.lengths_b[ids]), spans)

    def learn(self, words: list[str]) -> None:
        """Aligns new words, each with a space before it; if they are not given back together, in halves."""
        texts = [" " + " ".join(words[at:at + WORDS_IN_TEXT]) for at in range(0, len(words), WORDS_IN_TEXT)]
        a = self.ends_a(texts)
        b = a and self.ends_b(texts)
        if not b and len(words) > 1:
            self.learn(words[:len(words) // 2])
            return self.learn(words[len(words) // 2:])
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        none = np.zeros(0, np.int64)
        (ids_a, ends_a), (ids_b, ends_b) = (a, b) if b else ((none, none), (none, none))
        word_ends = np.cumsum([1 + len(word.encode()) for word in words])
        per_word = lambda ends: np.bincount(np.searchsorted(word_ends, ends), minlength=len(words))

        # Between two neighbouring ends of either kind lies exactly one token of each, and that is one link.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        last = np.append(ends[1:] != ends[:-1], True)[:len(ends)]
        either, both = ends[last], ends[~last]
        links = ids_a[np.searchsorted(ends_a, either)] << 32 | ids_b[np.searchsorted(ends_b, either)]
        self.figures = np.hstack([self.figures, [per_word(ends) for ends in (ends_a, ends_b, both, either)]])
        self.links = np.append(self.links, links)
        self.link_ends = np.append(self.link_ends, self.link_ends[-1] + np.cumsum(per_word(either)))

        # Tokens in the order of the groups, those of A first, each with the mark that follows it.
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        marks = np.concatenate([both[group_a] == ends_a, 2 * (both[group_b] == ends_b)])
        written = (np.concatenate([ids_a, ids_b]) + len(self.shown) // 3 * marks)[order]
        after = np.append(0, np.cumsum(self.lengths_shown[written]))
        self.groups += b"".join(map(self.shown.__getitem__, written.tolist()))
        self.group_ends = np.append(self.group_ends, self.group_ends[-1] + after[np.cumsum(per_word(ends_a) + per_word(ends_b))])

    def numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts by number, and where each text's words end."""
        cut = [(BETWEEN_WORDS.split(text) if self.by_word else [text]) if text else [] for text in texts]
        distinct = set(chain.from_iterable(cut))
        new = distinct - self.number.keys()
        if len(self.number) + len(new) > MOST_WORDS and self.number:
            self.forget()
            new = distinct
        alone = [word for word in new if not self.by_word or word[-1].isspace()]
        for word in alone:
            self.learn([word])
        for joined in (list(filter(str.isascii, new.difference(alone))), [word for word in new.difference(alone) if not word.isascii()]):
            for at in range(0, len(joined), WORDS_AT_ONCE):
                self.learn(joined[at:at + WORDS_AT_ONCE])
        ends = np.cumsum([len(words) for words in cut], dtype=np.int64)
        return np.fromiter(map(self.number.__getitem__, chain.from_iterable(cut)), np.int64, ends[-1]), ends


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One for each worker process."""
    return Aligner(path_a, path_b)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of each stretch of ``values``; stretches may be empty."""
    upto = np.append(0, np.cumsum(values))
    return np.diff(upto[np.append(0, ends)])


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1``, ... of each stretch, one stretch after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _align(known: Aligner, keys: pa.Array, texts: list[str]) -> dict[str, list]:
    """One stored row for a stretch of documents."""
    words, ends = known.numbers(texts)
    starts = np.append(0, ends[:-1])
    exact = _sums(known.figures[0][words] == 0, ends) == 0
    if not exact.all():
        sizes = np.where(exact, ends - starts, 0)
        words, ends = words[_spread(starts, sizes)], np.cumsum(sizes)
        starts = np.append(0, ends[:-1])
    figures = [_sums(row[words], ends) for row in known.figures]

    groups = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(known.number), [None, pa.py_buffer(known.group_ends), pa.py_buffer(known.groups)])
    digests = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        told = groups.take(pa.array(words[start:end]))
        digests.append(hashlib.sha256(memoryview(told.buffers()[2])[:_length(told) - 1]).hexdigest() if end > start else "")

    distinct = np.flatnonzero(np.bincount(words, minlength=1))
    place = np.zeros(len(known.number) + 1, np.int64)
    place[distinct] = np.arange(len(distinct))
    words = place[words]
    sizes = known.link_ends[distinct + 1] - known.link_ends[distinct]
    links = known.links[_spread(known.link_ends[distinct], sizes)]
    # Compressed here, so that neither Spark nor Arrow ever holds the arrays at full length.
    binary = lambda values, kind: [zstandard.compress(np.ascontiguousarray(values, kind).tobytes())]
    return {"keys": pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys), "digests": [digests],
            **{name: [row.tolist()] for name, row in zip(FIGURES, figures)},
            "ends": binary(ends, np.int64), "words": binary(words, np.int32),
            "links": binary(links, np.int64), "link_ends": binary(np.cumsum(sizes), np.int64)}


def _length(texts: pa.LargeBinaryArray) -> int:
    return int(np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)[-1])


def _stored_arrays(batch: pa.RecordBatch, row: int) -> list[np.ndarray]:
    kinds = {"ends": np.int64, "words": np.int32, "links": np.int64, "link_ends": np.int64}
    return [np.frombuffer(zstandard.decompress(batch.column(name)[row].as_buffer()), kind) for name, kind in kinds.items()]


def _add_up(links: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(links, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, place, weights)
    return distinct, total


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    aligner.cache_clear()  # the worker may have aligned texts before
    for batch in batches:
        for row in range(len(batch)):
            _, words, links, link_ends = _stored_arrays(batch, row)
            times = np.bincount(words, minlength=len(link_ends))
            pairs, counts = _add_up(links, np.repeat(times, np.diff(np.append(0, link_ends))))
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])


def align(documents: DataFrame, tokenizer_a: str, tokenizer_b: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the numbers of tokens, groups and links, and how common the links are, for each document.

    A group ends wherever a token of A and one of B both end; ``groups_sha256`` is the digest of all groups, written as
    ``a1,a2|b1;a3|b2,b3``.  Every pair of tokens that share a byte is a link.  ``count_sum`` adds up, over the links, how many
    links of the corpus join the same two ids; ``n_best`` counts the links than which none is more common for their id of B.
    The tokenizer files are read on every executor.
    """
    spark = documents.sparkSession
    key_type = documents.schema[key].dataType.simpleString()

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(tokenizer_a, tokenizer_b)
        for batch in batches:
            keys, texts = batch.columns
            upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = 0
            while start < len(texts):
                before = upto[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(upto, before + STRETCH, "right")))
                some = [text or "" for text in texts[start:end].to_pylist()]
                yield pa.RecordBatch.from_pydict(_align(known, keys[start:end], some))
                start = end

    stretches = documents.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        stored, f"keys array<{key_type}>, digests array<string>, {', '.join(f'{c} array<bigint>' for c in FIGURES)}, "
                "ends binary, words binary, links binary, link_ends binary")
    folder = fresh_folder(spark, "aligned")
    stretches.write.option("parquet.block.size", ROW_GROUP).parquet(folder)
    stretches = spark.read.parquet(folder)

    pairs = stretches.select("ends", "words", "links", "link_ends").mapInArrow(_count_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = pairs.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)).checkpoint()
    highest = measured(pairs.groupBy("b").agg(F.max("n").alias("most")))
    pairs = measured(pairs.join(highest, "b").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best")))

    common = pairs.orderBy(F.desc("n"), "pair").limit(COMMON_PAIRS).toArrow().sort_by("pair")
    common = spark.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "n", "best")])

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = (np.append(column, 0) for column in common.value)
        for batch in batches:
            for i in range(len(batch)):
                ends, words, links, link_ends = _stored_arrays(batch, i)
                at = np.searchsorted(pair[:-1], links)
                found = (pair[at] == links) & (at < len(pair) - 1)
                at = np.where(found, at, len(pair) - 1)
                rare, rare_ends = links[~found], np.cumsum(~found)[link_ends - 1]
                sizes = np.diff(np.append(0, rare_ends))
                here = _spread((rare_ends - sizes)[words], sizes[words])
                bounds = np.append(0, _sums(sizes[words], ends).cumsum())
                columns = {c: batch.column(c)[i].values for c in ["keys", "digests", *FIGURES]}
                yield pa.RecordBatch.from_pydict(columns | {
                    "n_best": pa.array(_sums(_sums(best[at], link_ends)[words], ends)),
                    "count_sum": pa.array(_sums(_sums(n[at], link_ends)[words], ends)),
                    "rare": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(rare[here]))})

    names = [*FIGURES, "n_best", "count_sum"]
    rows = stretches.mapInArrow(figures, f"key {key_type}, groups_sha256 string, {', '.join(f'{c} bigint' for c in names)}, "
                                         "rare array<bigint>").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rest = rows.select("row", F.explode("rare").alias("pair")).join(pairs, "pair").groupBy("row").agg(
        F.sum("best").alias("more_best"), F.sum("n").alias("more"))
    return rows.join(rest, "row", "left").select(
        F.col("key").alias(key), *FIGURES, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")
