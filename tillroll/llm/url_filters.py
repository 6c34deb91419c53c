"""Allow and block lists for URLs, looked up in Bloom filter cascades.

A rule is a host and the beginning of a path, ``example.com/en/``.  It fits the host and its subdomains; of the rules that
fit a URL the longest decides.  A URL has one possible key for each shape of rule in the lists (number of host labels and
length of path), so looking up these keys finds every rule that fits.

A Bloom filter of the listed keys answers wrongly for a few unlisted ones.  Those are known: they are among the keys of the
corpus.  A second filter holds them, a third the listed keys that the second wrongly holds, and so on until no key of the
corpus is answered wrongly.  The level at which a key drops out tells whether it is listed.  Lookups are thus exact for the
whole corpus and need no join: the filters travel with the query as constants.

Size bound: the filters take about ten bits a rule; they grow with the lists, not with the corpus.

Defined results: a null URL or one without ``://`` has an empty host and path.  URLs that no rule fits get ``default``.  A
rule listed with both actions blocks.  Null rules are ignored.  Repeated rows are judged alike.
"""

from __future__ import annotations

import math
import struct

from pyspark.sql import Column, DataFrame, functions as F

FIRST_ERROR = 0.01  # share of unlisted keys that the first level lets through; later levels let half through
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def _positions(key: Column, level: int, hashes: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level), F.lit(i), key), F.lit(bits)) for i in range(hashes)]


class BloomFilter:
    """A filter over the ``key`` column of a table, as a binary constant."""

    def __init__(self, keys: DataFrame, count: int, error: float, level: int) -> None:
        self.level, self.hashes = level, max(1, round(-math.log2(error)))
        self.bits = 64 * math.ceil(max(1, count) * self.hashes / math.log(2) / 64)
        at = keys.select(F.explode(F.array(*_positions(F.col("key"), level, self.hashes, self.bits))).alias("at"))
        set_bits = at.select(F.shiftright("at", 6).alias("word"),
                             F.expr("shiftleft(1L, cast(at & 63 as int))").alias("bits"))
        empty = keys.sparkSession.range(self.bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long"))
        words = set_bits.union(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        ordered = words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]).first()[0]
        self.octets = F.lit(bytearray(struct.pack(f"<{len(ordered)}q", *ordered)))

    def might_hold(self, key: Column) -> Column:
        held = F.lit(True)
        for at in _positions(key, self.level, self.hashes, self.bits):
            octet = F.conv(F.hex(F.substring(self.octets, (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10)
            bit = F.element_at(F.array(*(F.lit(1 << i) for i in range(8))), (F.pmod(at, F.lit(8)) + 1).cast("int"))
            held = held & (octet.cast("int").bitwiseAND(bit) != 0)
        return held


class Cascade:
    """Exact membership in ``listed`` for every key of ``universe``; both have a column ``key``."""

    def __init__(self, listed: DataFrame, universe: DataFrame) -> None:
        inside = listed.select("key").distinct().checkpoint()
        level, count, error = BloomFilter(inside, inside.count(), FIRST_ERROR, 1), 1, 0.5
        self.levels = [level]
        outside = universe.where(level.might_hold(F.col("key"))).distinct().join(inside, "key", "left_anti").checkpoint()
        while count := outside.count():
            level = BloomFilter(outside, count, error, len(self.levels) + 1)
            self.levels.append(level)
            # What the new level wrongly holds is the next one's to encode.
            inside, outside = outside, inside.where(level.might_hold(F.col("key"))).checkpoint()

    def holds(self, key: Column) -> Column:
        """A key that a level does not hold is of the other kind; one that all hold is of the last level's kind."""
        result = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            result = F.when(level.might_hold(key), result).otherwise(F.lit(level.level % 2 == 0))
        return result


def _key(labels: int, size: int) -> Column:
    """What a URL would be listed under by a rule of this shape, from columns ``host`` and ``path``; null if too short."""
    return F.when(F.length("path") >= size, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, size)))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has columns ``rule`` and ``action`` (``allow`` or ``block``).
    """
    split = rules.where("rule is not null").select(F.col("rule").alias("key"), "action",
                                                   F.substring_index("rule", "/", 1).alias("host")).checkpoint()
    shapes = [tuple(r) for r in split.select(
        F.size(F.split("host", r"\.")), F.length("key") - F.length("host")).distinct().collect()]
    rows = pages.withColumns({"host": host(F.col(f"`{url}`")), "path": path(F.col(f"`{url}`"))})
    if not shapes:
        return rows.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    universe = (rows.select("host", "path").select(F.explode(F.array(*(_key(*shape) for shape in shapes))).alias("key"))
                .where("key is not null"))
    allowed, blocked = (Cascade(split.where(F.col("action") == action), universe) for action in ("allow", "block"))
    keys = F.array(*(F.struct(_key(labels, size).alias("key"), F.lit(labels).alias("labels")) for labels, size in shapes))
    found = F.transform(F.filter(keys, lambda k: k["key"].isNotNull()), lambda k: F.struct(
        F.length(k["key"]).alias("length"), k["labels"].alias("labels"), blocked.holds(k["key"]).alias("blocked"),
        allowed.holds(k["key"]).alias("allowed"), k["key"].alias("key")))
    longest = F.array_max(F.filter(found, lambda k: k["blocked"] | k["allowed"]))
    return (rows.withColumn("_rule", longest)
            .withColumns({"rule": F.col("_rule.key"), "verdict": F.when(F.col("_rule").isNull(), F.lit(default))
                          .when(F.col("_rule.blocked"), F.lit("block")).otherwise(F.lit("allow"))}).drop("_rule"))
