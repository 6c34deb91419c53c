"""Mix sources to target weights, by thresholds on a hash of each document.

Every document has a fixed place in its source: a hash of its key.  A source that is to give three tenths of its words
gives the documents whose hash lies below a threshold, so a larger target always contains the smaller one.  Thresholds
come from histograms, without sorting: sizes are summed by source and hash range, a running sum finds the range in which
the target is reached, and only that range is split further, until it holds one document.  A source whose target exceeds
its size is repeated whole, and once more below the threshold.

Defined results: a null or wordless text has size 0; it is taken 0 words.  Null is a source of its own.  Rows with equal
keys share a hash, so they are taken together.  The document in which the target is reached is taken if that brings the
source closer to its target.  An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillroll.llm.common import measured, words

MAX_REPEATS = 3
PLACE_BITS = 60
LEVEL_BITS = 12  # each level splits a range of hashes into 4096


def targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to rows of ``source``, ``source_size`` and ``weight``.

    All sizes together are shared by weight.  A source gets at most ``max_repeats`` times its size; what it leaves is
    shared among the others by weight, until none is above.  Each pass is one sum over the sources, and every pass but
    the last limits at least one more.
    """
    limit = max_repeats * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0
    while True:
        full = F.col("weight") * F.lit(share) >= limit
        taken, weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        new = (total - (taken or 0)) / weight if weight else share
        if new <= share:
            return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(share)))
        share = new


def _place(key: str) -> Column:
    """The document's place in its source: ``PLACE_BITS`` bits of a hash."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(f"`{key}`")), 64 - PLACE_BITS)


def thresholds(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """``source``, ``source_size``, ``target``, ``repeats`` (whole copies) and ``below``: the place below which a
    document is taken once more.

    ``sized`` has ``source``, ``place`` and ``size`` of each document.  ``prefix`` is the range of places in which a
    source reaches its target and ``rest`` the words still to be taken there.
    """
    result = ["source", "source_size", "target", "repeats", "below"]
    size = F.col("source_size")
    state = sources.withColumn("repeats", F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0))
    state = measured(state.withColumn("rest", F.col("target") - F.col("repeats") * size).withColumns({
        "prefix": F.lit(0).cast("long"), "below": F.lit(0).cast("long"), "settled": F.col("rest") <= 0}))
    settled = [state.where("settled").select(result)]
    for shift in range(PLACE_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        unsettled = state.where("not settled").drop("settled", "below").withColumnRenamed("source", "_source")
        if unsettled.isEmpty():
            break
        inside = sized.join(unsettled.select("_source", "prefix"), sized["source"].eqNullSafe(F.col("_source"))
                            & (F.shiftright("place", shift + LEVEL_BITS) == F.col("prefix")))
        sums = inside.groupBy("source", F.shiftright("place", shift).alias("bucket")).agg(
            F.sum("size").alias("held"), F.min("place").alias("low"), F.max("place").alias("high"))
        upto = F.sum("held").over(Window.partitionBy("source").orderBy("bucket"))
        edge = (sums.withColumn("before", upto - F.col("held"))
                .join(unsettled, F.col("source").eqNullSafe(F.col("_source")))
                .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("held") >= F.col("rest"))))
        single, rest = F.col("low") == F.col("high"), F.col("rest") - F.col("before")
        state = measured(edge.select(
            "source", "source_size", "target", "repeats", rest.alias("rest"), F.col("bucket").alias("prefix"),
            F.when(single, F.col("low") + (2 * rest > F.col("held")).cast("long")).alias("below"),
            single.alias("settled")))
        settled.append(state.where("settled").select(result))
    return measured(reduce(DataFrame.union, settled))


def mix(documents: DataFrame, weights: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``key``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``taken``, for every document.

    ``weights`` has one row of ``source`` and ``weight`` for each source; a source without a row is not taken.
    """
    sized = documents.select(F.col(f"`{key}`"), F.col(f"`{source}`").alias("source"), _place(key).alias("place"),
                             F.size(words(F.col(f"`{text}`"))).cast("long").alias("size")).checkpoint()
    return taken(sized, plan(sized, weights, max_repeats)).select(
        key, "source", "size", "source_size", "target", "taken")


def plan(sized: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The thresholds of every source for these weights."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.select(F.col("source").alias("_source"), "weight")
    known = sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"))
    return thresholds(sized, targets(measured(known), max_repeats))


def taken(sized: DataFrame, limits: DataFrame) -> DataFrame:
    """Rows of ``source``, ``place`` and ``size`` with their source's limits, ``copies`` and ``taken`` words."""
    limits = limits.withColumnRenamed("source", "_source")
    copies = F.col("repeats") + (F.col("place") < F.col("below")).cast("long")
    return (sized.join(limits, sized["source"].eqNullSafe(limits["_source"])).drop("_source")
            .withColumn("copies", copies).withColumn("taken", F.col("size") * F.col("copies")))


def resample(documents: DataFrame, weights: DataFrame, key: str = "doc_id", text: str = "text",
             source: str = "source", max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents as the mix takes them: some left out, some repeated, with the columns they came with."""
    place = [F.col(f"`{source}`").alias("source"), _place(key).alias("place")]
    sized = documents.select(*place, F.size(words(F.col(f"`{text}`"))).cast("long").alias("size")).checkpoint()
    own = F.struct(*(documents[f"`{c}`"] for c in documents.columns)).alias("_document")
    chosen = taken(documents.select(own, *place, F.lit(0).alias("size")), plan(sized, weights, max_repeats))
    return (chosen.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("_document.*"))


def weights_in_turn(documents: DataFrame, turn: list[float], source: str = "source") -> DataFrame:
    """Weights for all sources: in code-point order, null last, they take the values of ``turn``, over and over.

    The order is that of the list of sources, one row each, not of documents.
    """
    names = documents.select(F.col(f"`{source}`").alias("source")).distinct()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*(F.lit(float(w)) for w in turn))
    return names.select("source", F.get(values, number % len(turn)).alias("weight"))
