"""Near-duplicate groups by SimHash fingerprints, found through Golay-code keys.

A fingerprint holds 64 majority votes over the hashes of a text's word shingles, so near copies differ in few bits.  Two
texts are linked if their fingerprints differ in at most ``MAX_BITS`` bits.  Linked pairs are found without comparing all:

* The 64 bits are cut into five segments.  Four differing bits leave at least one segment untouched, and of the other
  four segments, taken in two halves, one half holds at most two of the differing bits.
* The binary Golay code puts every 23-bit word within three bits of exactly one codeword.  A word at distance three also
  gets the five codewords at distance four.  Two words that differ in at most two bits then share a codeword.
* A key is an untouched segment and a codeword index of a half; two linked fingerprints share at least one key.

Only distinct fingerprints get keys, so exact copies cost one row each.  Rows with equal keys are compared bit by bit, and
each key yields links that connect what is connected, never all pairs: once a fingerprint is reached, it is not compared
again, which keeps large groups of near copies close to linear.

Defined results: a null or wordless text has fingerprint zero and is linked like any other.  A text shorter than a shingle
is one shingle.  Repeated rows have equal fingerprints and so share a group.  Long texts are hashed in blocks.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCK = 1 << 16

# Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011
GOLAY_BITS = 23
SEGMENTS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]  # first bit and number of bits


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint: a bit is set if it is set in over half the shingles' hashes."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()  # of bytes, both touch ASCII only
    if not tokens:
        return 0
    body = b" ".join(tokens)
    spaces = np.flatnonzero(np.frombuffer(body, np.uint8) == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(body))
    span = min(shingle_words, len(tokens)) - 1
    starts, ends = starts[: len(starts) - span].tolist(), ends[span:].tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = [xxhash.xxh64_intdigest(body[a:b], HASH_SEED)
                  for a, b in zip(starts[at:at + BLOCK], ends[at:at + BLOCK])]
        octets = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def with_fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fingerprint``, the 64 bits as a signed long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], [key, "fingerprint"])

    pair = documents.select(key, F.col(text).cast("string"))
    return pair.mapInArrow(hashed, f"`{key}` {documents.schema[key].dataType.simpleString()}, fingerprint bigint")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each word's polynomial by the generator: equal for words that differ by a codeword."""
    rest = words.astype(np.int64)
    for bit in range(GOLAY_BITS - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_GENERATOR << (bit - 11)), rest)
    return rest


@lru_cache
def _error_patterns() -> np.ndarray:
    """By syndrome, the bit patterns that lead from a word to the codewords that serve as its keys.

    The nearest codeword comes first.  If it is three bits away, the five codewords at four bits follow; else it repeats.
    """
    table = np.zeros((2048, 6), np.int64)
    filled = np.zeros(2048, np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(GOLAY_BITS), weight)], np.int64)
        for pattern, at in zip(patterns.tolist(), _syndrome(patterns).tolist()):
            if weight <= 3:
                table[at] = pattern
                filled[at] = 1 if weight == 3 else 6
            elif filled[at] < 6:
                table[at, filled[at]] = pattern
                filled[at] += 1
    return table


def golay_indices(words: np.ndarray) -> np.ndarray:
    """Six codeword indices (12 bits) for each 23-bit word; words within two bits of each other share one."""
    return (words[:, None] ^ _error_patterns()[_syndrome(words)]) >> 11


def candidate_keys(prints: np.ndarray) -> np.ndarray:
    """A row of keys for each fingerprint; those within ``MAX_BITS`` of each other share at least one."""
    bits = prints.view(np.uint64)
    part = [(bits >> np.uint64(first) & np.uint64((1 << size) - 1)).astype(np.int64) for first, size in SEGMENTS]
    keys = []
    for exact in range(len(SEGMENTS)):
        a, b, c, d = (part[i] for i in range(len(SEGMENTS)) if i != exact)
        for half, (left, right) in enumerate(((a, b), (c, d))):
            word = (left << 13 | right) & ((1 << GOLAY_BITS) - 1)
            prefix = ((exact * 2 + half) << 13 | part[exact]) << 12
            keys.append(prefix[:, None] | golay_indices(word))
    return np.concatenate(keys, axis=1)


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for at in range(0, len(prints), BLOCK):
            some = prints[at:at + BLOCK]
            keys = np.sort(candidate_keys(some), axis=1)
            new = np.ones(keys.shape, bool)
            new[:, 1:] = keys[:, 1:] != keys[:, :-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[new]), pa.array(np.repeat(some, new.sum(axis=1)))], ["key", "fingerprint"])


def _reach(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect the fingerprints of one key as all their links would."""
    rest = prints
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and len(rest):
            near = np.bitwise_count((rest ^ frontier.pop()).view(np.uint64)) <= max_bits
            if near.any():
                frontier.extend(rest[near])
                yield from ((int(root), int(found)) for found in rest[near])
                rest = rest[~near]


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int, few: int = 16) -> pa.RecordBatch:
    """Links within equal keys of sorted rows: small groups row by row at growing distance, large ones by reach."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    large = [link for at, size in zip(starts[sizes > few], sizes[sizes > few])
             for link in _reach(prints[at:at + size], max_bits)]
    left, right = [np.array([a for a, _ in large], np.int64)], [np.array([b for _, b in large], np.int64)]
    after = np.repeat(starts + np.where(sizes > few, 0, sizes), sizes)  # where a row's small group ends
    rows = np.arange(len(keys))
    for step in range(1, few):
        rows = rows[rows + step < after[rows]]
        near = np.bitwise_count((prints[rows] ^ prints[rows + step]).view(np.uint64)) <= max_bits
        left.append(prints[rows[near]])
        right.append(prints[rows[near] + step])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct values of a ``fingerprint`` column within ``max_bits`` (at most 4)."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"keys are complete for at most {MAX_BITS} differing bits")

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            values = np.concatenate([values, batch.column(1).to_numpy(zero_copy_only=False)])
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on in the next batch
            if cut:
                yield _links(keys[:cut], values[:cut], max_bits)
                keys, values = keys[cut:], values[cut:]
        if len(keys):
            yield _links(keys, values, max_bits)

    keyed = prints.select("fingerprint").distinct().mapInArrow(_key_rows, "key bigint, fingerprint bigint")
    dealt = keyed.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(matched, "a bigint, b bigint").distinct()


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, the smallest key that links lead to, for every document."""
    hashed = with_fingerprints(documents, key, text, shingle_words).checkpoint()
    groups = connected_components(link_fingerprints(hashed, max_bits))
    first = hashed.groupBy("fingerprint").agg(F.min(key).alias("_first"))
    placed = first.join(groups, first["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = placed.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = placed.join(lowest, "component").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def keep_first(documents: DataFrame, key: str = "doc_id", text: str = "text",
               shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest key, with the columns it came with.

    Keys may be missing or repeated: rows are told apart by key and text together.  Those without a key come last in their
    group, and a digest of the text decides between equal keys.
    """
    digest = F.coalesce(F.sha2(F.col(text).cast("string").cast("binary"), 256), F.lit(""))
    named = documents.withColumn("_row", F.struct(
        F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), digest.alias("digest")))
    groups = near_duplicate_groups(named, "_row", text, shingle_words, max_bits)
    extra = groups.where(~F.col("_row").eqNullSafe(F.col("component_id"))).select("_row")
    return named.join(extra, "_row", "left_anti").dropDuplicates(["_row"]).select(documents.columns)
