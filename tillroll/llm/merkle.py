"""Merkle manifest: one root digest for a table, and for every record the proof that it belongs to it.

Records are the leaves.  Within each group (a source, say) they are ordered by key, and every 16 neighbours become one node,
level by level, until one is left: the group's root.  The groups' roots, ordered by group, are combined likewise.

A record's place in its group, written in base 16, names its ancestors.  Leaves are gathered in blocks of 4096 neighbours;
within a block the digits of the place are grouped away one after another, so that each node holds its children as nested
structs.  Opening a finished block again hands every leaf its siblings of all three levels without a join.  Blocks are the
leaves of the next tier, so that no row ever holds more than one block.  What lies above a block is joined to it once, before
it is opened.

Defined results: null values are told from empty ones.  Null groups form a group of their own, which comes first.  Records
without a key come first in their group; equal keys are ordered by digest.  Repeated rows are leaves of their own.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillroll.llm.common import measured

WIDTH = 16
LEVELS = 3  # in a block
BLOCK = WIDTH ** LEVELS
PATH = "array<struct<left string, right string>>"


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or as a hyphen if it is null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _ranked(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``place`` within the ``group``, from 0, and the group's ``size``.  No task sees more than its share of a group."""
    by = [F.col("group"), *map(F.col, order)]
    lined_up = leaves.repartitionByRange(*by, F.monotonically_increasing_id()).sortWithinPartitions(*by)
    rows = lined_up.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)).checkpoint()
    parts = rows.groupBy("group", "part").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    within = Window.partitionBy("group")
    starts = parts.select("group", "part", F.sum("n").over(within).alias("size"),
                          (F.sum("n").over(within.orderBy("part")) - F.col("n") - F.col("start")).alias("shift"))
    return rows.join(measured(starts), ["group", "part"]).withColumn("place", F.col("at") + F.col("shift"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per ``group`` and ``block`` of neighbours, with its ``digest`` and ``children``, from nodes with ``group``,
    ``size``, ``place``, ``digest`` and ``item``."""
    digits = [F.floor(F.col("place") / WIDTH ** level) % WIDTH for level in range(LEVELS)]
    rows = nodes.withColumns({f"d{level}": digit for level, digit in enumerate(digits)})
    rows = rows.withColumn("block", F.floor(F.col("place") / BLOCK)).repartition("group", "block")
    child = F.struct("d0", "digest", "item")
    for level in range(LEVELS):
        rows = rows.groupBy("group", "size", "block", *(f"d{above}" for above in range(level + 1, LEVELS))).agg(
            F.array_sort(F.collect_list(child), lambda a, b: (a[f"d{level}"] - b[f"d{level}"]).cast("int")).alias("children"))
        digests = F.col("children.digest")
        joined = F.when(F.col("size") > WIDTH ** level, F.sha2(F.array_join(digests, ""), 256)).otherwise(digests[0])
        rows = rows.withColumn("digest", joined)
        child = F.struct(f"d{level + 1}", "digest", "children")
    return rows.checkpoint()


def _opened(blocks: DataFrame) -> DataFrame:
    """The leaves of the blocks again: ``digest``, ``item`` and ``path``, the siblings up to the block's own digest.

    Other columns of the blocks are handed down.
    """
    def with_siblings(children: Column) -> Column:
        return F.transform(children, lambda child, i: F.struct(child.alias("child"), F.struct(
            F.array_join(F.slice(children["digest"], F.lit(1), i), "").alias("left"),
            F.array_join(F.slice(children["digest"], i + 2, F.lit(WIDTH)), "").alias("right")).alias("step")))

    kept = [c for c in blocks.columns if c not in ("digest", "children")]
    rows = blocks.withColumn("path", F.array().cast(PATH))
    for level in reversed(range(LEVELS)):
        step = F.when(F.col("size") > WIDTH ** level, F.array("one.step")).otherwise(F.array().cast(PATH))
        below = [F.col("one.child.children").alias("children")] if level else [F.col("one.child.digest"), F.col("one.child.item")]
        rows = rows.select(*kept, "path", F.explode(with_siblings(F.col("children"))).alias("one")).select(
            *kept, F.concat(step, "path").alias("path"), *below)
    return rows


def _above(blocks: DataFrame) -> DataFrame:
    """For each ``group`` and ``block``, the group's root (``top``) and the path that leads there (``above``)."""
    if blocks.where(F.col("size") > BLOCK).isEmpty():
        return blocks.select("group", "block", F.col("digest").alias("top"), F.array().cast(PATH).alias("above"))
    upper = _blocks(blocks.select("group", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), "digest",
                                  F.col("block").alias("item")))
    return _opened(upper.join(_above(upper), ["group", "block"])).select(
        "group", F.col("item").alias("block"), "top", F.concat("path", "above").alias("above"))


def prove(leaves: DataFrame, key: str, group: str, digest: str = "digest") -> DataFrame:
    """The leaves with their columns, the group's root ``subroot``, the table's ``root`` and the ``path`` between.

    ``path`` lists, from the leaf up, what stands to the ``left`` and ``right`` of the own digest in each node.
    """
    item = F.struct(*(F.col(f"`{c}`") for c in leaves.columns))
    nodes = leaves.select(F.struct(F.col(group).alias("group")).alias("group"), F.col(key).alias("key"),
                          F.col(digest).alias("digest"), item.alias("item"))
    blocks = _blocks(_ranked(nodes, ["key", "digest"]))
    tops = measured(_above(blocks))

    roots = tops.where("block = 0").select(F.lit(0).alias("group"), F.col("group").alias("item"), F.col("top").alias("digest"))
    united = _blocks(_ranked(roots, ["item"]))
    ends = _opened(united.join(_above(united), ["group", "block"])).select(
        F.col("item").alias("group"), F.col("top").alias("root"), F.concat("path", "above").alias("last"))

    whole = blocks.join(tops, ["group", "block"]).join(measured(ends), "group")
    return _opened(whole).select("item.*", F.col("top").alias("subroot"), "root", F.concat("path", "above", "last").alias("path"))


def verify(records: DataFrame, columns: Sequence[str], received: Mapping[str, str], key: str, group: str) -> DataFrame:
    """Builds the manifest of ``records`` and checks received values against it.

    ``received`` maps columns to those that hold their values as received; all others count as received unchanged.  Returns
    ``key``, ``leaf``, ``subroot``, ``root``, ``path``, ``folded_root`` (what follows from the received record and the
    original proof) and ``verified``.
    """
    leaves = records.select(
        F.col(key).alias("key"), F.col(group).alias("group"), record_digest([F.col(c) for c in columns]).alias("leaf"),
        record_digest([F.col(received.get(c, c)) for c in columns]).alias("found"))
    proven = prove(leaves, "key", "group", "leaf").withColumn("folded_root", folded(F.col("found"), F.col("path")))
    return proven.select(F.col("key").alias(key), "leaf", "subroot", "root", "path", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
