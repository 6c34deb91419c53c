"""Exact duplicates: documents whose texts are equal once white space is deleted.

Documents are grouped by 128 bits of the SHA-256 digest of the squeezed text.  To exclude collisions, texts of equal hash are
compared byte by byte: a grouping by hash and text, reduced in each task before anything is moved, shows which hashes stand
for more than one text.  Their documents are grouped by the text itself.  So a group always holds equal texts, no group is
ever gathered, and each text is shuffled once at most, however many copies there are.

Of each group the document with the longest original text stays, then that with the smallest key.

Defined results: null, empty and blank texts are equal to each other.  Documents without a key come after those with one,
and of rows that agree in key, length and text exactly one stays.  Other columns do not matter.  An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillroll.llm.common import measured, one_row_each

WHITE_SPACE = " \t\n\x0b\x0c\r"
HASH_DIGITS = 32  # hexadecimal


def squeezed(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _described(documents: DataFrame, key: str, text: str, hash_digits: int) -> DataFrame:
    content = squeezed(F.col(text))
    digest = F.sha2(content, 256)
    return documents.select(
        F.col(key).alias("key"), F.coalesce(F.length(F.col(text).cast("string")), F.lit(0)).alias("length"),
        digest.alias("digest"), F.left(digest, F.lit(hash_digits)).alias("hash"), content.alias("content"))


def copy_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", hash_digits: int = HASH_DIGITS) -> DataFrame:
    """One row per document: ``key``, ``length`` and ``digest`` of the text, ``keep`` (the key of the document that stays in
    its place), ``group_size`` and ``kept``.

    ``digest`` is that of the squeezed text, ``length`` that of the original.  Fewer ``hash_digits`` give the same result
    with more collisions to part.
    """
    described = _described(documents, key, text, hash_digits)
    rows = described.drop("content").checkpoint()
    texts = described.select("hash", "content").distinct()
    collided = measured(texts.groupBy("hash").count().where("count > 1").select("hash"))

    # ``told`` parts the texts of a collided hash; it is the same for all texts of any other.
    plain = rows.join(collided, "hash", "left_anti").withColumn("told", F.lit(""))
    parted = described.join(collided, "hash", "left_semi").withColumnRenamed("content", "told")
    rows = plain.unionByName(parted).withColumn("row", F.monotonically_increasing_id()).checkpoint()

    order = F.struct((-F.col("length")).alias("shorter"), F.col("key").isNull().alias("no_key"), "key", "row")
    groups = measured(rows.groupBy("hash", "told").agg(F.count("*").alias("n"), F.min(order).alias("first")).where("n > 1"))
    return rows.join(groups, ["hash", "told"], "left").select(
        "key", "length", "digest", F.when(F.col("n") > 1, F.col("first.key")).otherwise(F.col("key")).alias("keep"),
        F.coalesce("n", F.lit(1)).alias("group_size"), F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"))


def drop_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with the columns they came with."""
    identity = ["key", "length", "digest"]
    rows = copy_groups(documents, key, text).select(F.struct(*identity).alias("_row"), "kept")
    named = documents.withColumn("_row", F.struct(
        F.col(key).alias("key"), F.coalesce(F.length(F.col(text).cast("string")), F.lit(0)).alias("length"),
        F.sha2(squeezed(F.col(text)), 256).alias("digest")))
    return one_row_each(named, rows, "_row").select(documents.columns)
