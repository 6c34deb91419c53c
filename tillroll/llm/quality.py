"""Quality rules: fixed limits on repetition and length, then robust multivariate outliers.

Every text is described by a few statistics.  Texts that break a fixed limit fail at once.  For the others, a vector of
transformed statistics is compared with the typical vector of their language and source.  Centre and scatter come from
the minimum covariance determinant: of the three quarters of a group that lie closest together, so that junk, even if it
is a large share of a source, does not define what is normal there.  A text is an outlier if its squared Mahalanobis
distance exceeds ``MAX_DISTANCE2``.

All of it is DataFrame code.  A concentration step is one aggregation over the statistics table: rows are binned by
distance within their group, and each bin carries the sums from which the next centre and scatter follow, so no group is
ever gathered or sorted.

Every language and source has a model of its own.  Few texts say little about what is normal, so a source's centre and scatter
are drawn towards those of its language, a language's towards those of all texts, and these towards ordinary prose.  The pull
fades smoothly as a group grows: no group size switches between two ways of judging.

Defined results: a null or empty text has zero statistics and fails the length limit.  Null languages and sources are
groups of their own.  Repeated rows are judged alike.  An empty table gives an empty result.  Other columns of the input are
passed through unchanged.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillroll.llm.common import WORD, let, measured, words

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 5

# Fixed limits.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# The transformed vector and, for each part, the spread that is harmless in any group: where nearly all texts agree
# exactly (no symbols at all, say), a small departure must not count as many standard deviations.
HARMLESS_SPREAD = {"word_length": 0.07, "symbols": 0.1, "dup_lines": 0.12, "repeats": 0.06}
PARTS = list(HARMLESS_SPREAD)
PAIRS = [(i, j) for i in range(len(PARTS)) for j in range(i + 1)]

# Texts of few words vary more.  Their rates are drawn towards those of ordinary prose by this many words of it.
PRIOR_WORDS = 50
PRIOR_WORD_LENGTH = 5.0

# A group's own centre and scatter count as much as those of the wider group around it once it has this many texts.
TRUSTED = 50
# Languages differ from each other, and all texts from ordinary prose, by about this much.
VARIETY = {"word_length": 0.7, "symbols": 0.2, "dup_lines": 0.2, "repeats": 0.1}
CORE = 0.75
# A group's concentration steps end when one lowers its log-determinant by less than this.  The harmless spread bounds the
# determinant from below, so they always end.
SETTLED = 0.02
MAX_DISTANCE2 = 25.0


def repeated_words(tokens: Column) -> Column:
    """How many words stand in a window of five words that occurs at least twice in the text.

    Windows are compared by 64-bit hashes.  Texts without a repeated window, nearly all, stop after one hash-set pass.
    """
    def windows(w: Column) -> Column:
        return F.when(
            F.size(w) >= WINDOW,
            F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW)))),
        ).otherwise(F.array().cast("array<bigint>"))

    def starts(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        return let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(F.transform(s, lambda x, k: F.struct(
                x["i"].alias("i"),
                (F.coalesce(F.get(s, k - 1)["g"] == x["g"], F.lit(False))
                 | F.coalesce(F.get(s, k + 1)["g"] == x["g"], F.lit(False))).alias("again"))),
                lambda x: x["again"]),
            lambda x: x["i"])))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return let(let(tokens, windows), lambda grams: F.when(
        F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0)).otherwise(let(starts(grams), covered)))


def with_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with the columns of ``STATISTICS``, all long.  Columns of these names are replaced."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD))
    facts = let(words(body), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    return (documents.withColumn("_facts", facts)
            .withColumns({
                "n_words": F.col("_facts.n_words"),
                "word_chars": F.col("_facts.word_chars"),
                "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]", ""))).cast("long"),
                "n_dup_lines": let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long"),
                "n_repeat_words": F.col("_facts.n_repeat_words")})
            .drop("_facts"))


def breaks_limits() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _vector() -> dict[str, Column]:
    n = F.col("n_words") + F.lit(float(PRIOR_WORDS))
    return {
        "word_length": F.log((F.col("word_chars") + PRIOR_WORDS * PRIOR_WORD_LENGTH) / n),
        "symbols": F.sqrt(F.col("n_symbols") / n),
        "dup_lines": F.sqrt(10 * F.col("n_dup_lines") / n),
        "repeats": F.col("n_repeat_words") / n,
    }


def _chi2(x: float, degrees: int) -> float:
    """Distribution function of chi-squared with an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def _core_factor() -> float:
    """What the scatter of the innermost ``CORE`` of a normal sample is multiplied by to give that of the whole."""
    low, high = 0.0, 100.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi2(mid, len(PARTS)) < CORE else (low, mid)
    return CORE / _chi2(low, len(PARTS) + 2)


def _with_root(models: DataFrame) -> DataFrame:
    """Adds the Cholesky root of the scatter (``r_i_j``) and the logarithm of its determinant.

    ``m_i`` is the centre and ``c_i_j`` the scatter; the harmless spread is added to its diagonal first.
    """
    spread = list(HARMLESS_SPREAD.values())
    for j in range(len(PARTS)):
        rest = F.col(f"c_{j}_{j}") + spread[j] ** 2
        for k in range(j):
            rest -= F.col(f"r_{j}_{k}") ** 2
        models = models.withColumn(f"r_{j}_{j}", F.sqrt(F.greatest(rest, F.lit(spread[j] ** 2 / 2))))
        for i in range(j + 1, len(PARTS)):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest -= F.col(f"r_{i}_{k}") * F.col(f"r_{j}_{k}")
            models = models.withColumn(f"r_{i}_{j}", rest / F.col(f"r_{j}_{j}"))
    return models.withColumn("log_det", sum(2 * F.log(F.col(f"r_{j}_{j}")) for j in range(len(PARTS))))


def _with_distance(rows: DataFrame) -> DataFrame:
    """Adds ``distance2``, the squared Mahalanobis distance, by forward substitution."""
    for i, part in enumerate(PARTS):
        rest = F.col(part) - F.col(f"m_{i}")
        for k in range(i):
            rest -= F.col(f"r_{i}_{k}") * F.col(f"_y{k}")
        rows = rows.withColumn(f"_y{i}", rest / F.col(f"r_{i}_{i}"))
    solved = [f"_y{i}" for i in range(len(PARTS))]
    return rows.withColumn("distance2", sum(F.col(y) ** 2 for y in solved)).drop(*solved)


def _scopes(lang: Column, source: Column) -> dict[str, Column]:
    """The groups that a text belongs to, widest first.  Within a struct, which is never null itself, nulls meet in joins."""
    none = lambda column: F.when(F.lit(False), column)
    return {name: F.struct(F.lit(level).alias("level"), l.alias("lang"), s.alias("source")) for level, (name, l, s) in enumerate(
        [("of_all", none(lang), none(source)), ("of_lang", lang, none(source)), ("scope", lang, source)])}


def _moments(binned: DataFrame) -> DataFrame:
    """Centre and scatter of each scope and start from bins' sums."""
    n = F.sum("n")
    sums = binned.groupBy("scope", "start").agg(
        n.alias("n"), *(F.sum(f"s_{i}").alias(f"s_{i}") for i in range(len(PARTS))),
        *(F.sum(f"p_{i}_{j}").alias(f"p_{i}_{j}") for i, j in PAIRS))
    return sums.select(
        "scope", "start", *((F.col(f"s_{i}") / F.col("n")).alias(f"m_{i}") for i in range(len(PARTS))),
        *((F.col(f"p_{i}_{j}") / F.col("n") - F.col(f"s_{i}") * F.col(f"s_{j}") / F.col("n") ** 2)
          .alias(f"c_{i}_{j}") for i, j in PAIRS))


def _sums() -> list[Column]:
    return [F.count("*").alias("n"), *(F.sum(p).alias(f"s_{i}") for i, p in enumerate(PARTS)),
            *(F.sum(F.col(PARTS[i]) * F.col(PARTS[j])).alias(f"p_{i}_{j}") for i, j in PAIRS)]


def _quartiles(vectors: DataFrame) -> DataFrame:
    """Median (``i_m``) and spread by the quartiles (``i_sd``) of each part and scope.

    They are read from counts of values rounded to 1/200, so a rerun gives the same.
    """
    long = vectors.select("scope", F.explode(F.array(*(
        F.struct(F.lit(i).alias("part"), F.round(F.col(p) * 200).cast("long").alias("value"))
        for i, p in enumerate(PARTS)))).alias("_x")).select("scope", "_x.*")
    counts = long.groupBy("scope", "part", "value").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("scope", "part").orderBy("value"))
    ranks = counts.withColumn("upto", upto).withColumn("all", F.sum("n").over(Window.partitionBy("scope", "part")))
    at = lambda share: (F.min(F.when(F.col("upto") >= share * F.col("all"), F.col("value"))) / 200.0)
    return ranks.groupBy("scope").pivot("part", list(range(len(PARTS)))).agg(
        at(0.5).alias("m"), ((at(0.75) - at(0.25)) / 1.349).alias("sd"))


def _starts(vectors: DataFrame) -> DataFrame:
    """Two first guesses per scope: plain mean and scatter, and medians with scatter from the quartiles."""
    plain = _moments(vectors.groupBy("scope").agg(*_sums()).withColumn("start", F.lit("mean")))
    medians = _quartiles(vectors).select(
        "scope", F.lit("median").alias("start"), *(F.col(f"{i}_m").alias(f"m_{i}") for i in range(len(PARTS))),
        *((F.col(f"{i}_sd") ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, j in PAIRS))
    return plain.unionByName(medians)


def fit(statistics: DataFrame, lang: str = "lang", source: str = "source") -> tuple[DataFrame, DataFrame]:
    """Group table, and the robust centre (``m_i``), scatter (``c_i_j``) and size of every source, language and all texts.

    Every step reads ``statistics`` again, so pass a stored table without the texts.
    """
    scopes = _scopes(F.col("_lang"), F.col("_source"))
    slim = statistics.where(~breaks_limits()).select(
        F.col(lang).alias("_lang"), F.col(source).alias("_source"), *(c.alias(p) for p, c in _vector().items()))
    groups = measured(slim.select("_lang", "_source").distinct().withColumns(scopes))
    vectors = slim.select(F.explode(F.array(*scopes.values())).alias("scope"), *PARTS)

    models = measured(_with_root(_starts(vectors)).withColumn("moves", F.lit(True)))
    first = True
    while first or not models.where("moves").isEmpty():
        near = (_with_distance(vectors.join(models.where("moves"), "scope"))
                .groupBy("scope", "start", F.floor(8 * F.log2(F.col("distance2") + 1e-6)).alias("bin")).agg(*_sums()))
        by_scope = Window.partitionBy("scope", "start")
        before = F.sum("n").over(by_scope.orderBy("bin")) - F.col("n")
        core = (near.withColumn("before", before).withColumn("all", F.sum("n").over(by_scope))
                .where(F.col("before") < CORE * F.col("all")))
        last = models.select("scope", "start", F.col("log_det").alias("_last"))
        moves = F.lit(first) | (F.col("_last") - F.col("log_det") >= SETTLED)
        moved = _with_root(_moments(core)).join(last, ["scope", "start"]).withColumn("moves", moves).drop("_last")
        previous, models = models, measured(moved.unionByName(models.where("not moves")))
        previous.unpersist()
        first = False

    best = Window.partitionBy("scope").orderBy("log_det", "start")
    factor = _core_factor()
    final = (models.withColumn("_rank", F.row_number().over(best)).where("_rank = 1")
             .select("scope", *(f"m_{i}" for i in range(len(PARTS))),
                     *((F.col(f"c_{i}_{j}") * factor).alias(f"c_{i}_{j}") for i, j in PAIRS)))
    return groups, measured(final.join(vectors.groupBy("scope").agg(F.count("*").alias("n")), "scope"))


def _blended(groups: DataFrame, models: DataFrame) -> DataFrame:
    """The groups with the centre and scatter that their texts are judged by."""
    ordinary = [math.log(PRIOR_WORD_LENGTH), 0.0, 0.0, 0.0]
    wider = {f"m_{i}": F.lit(x) for i, x in enumerate(ordinary)} | {f"c_{i}_{j}": F.lit(0.0) for i, j in PAIRS}
    variety = {f"c_{i}_{i}": x ** 2 for i, x in enumerate(VARIETY.values())}
    for scope in ("of_all", "of_lang", "scope"):
        own = models.select(F.col("scope").alias(scope), (F.col("n") / (F.col("n") + TRUSTED)).alias("_trust"),
                            *(F.col(c).alias(f"_{c}") for c in wider))
        apart = {} if scope == "scope" else variety
        groups = groups.join(own, scope).withColumns({
            c: F.col("_trust") * F.col(f"_{c}") + (1 - F.col("_trust")) * (value + apart.get(c, 0.0))
            for c, value in wider.items()}).drop("_trust", *(f"_{c}" for c in wider))
        wider = {c: F.col(c) for c in wider}
    return _with_root(groups.drop("of_all", "of_lang", "scope"))


def judge(documents: DataFrame, groups: DataFrame, models: DataFrame,
          lang: str = "lang", source: str = "source") -> DataFrame:
    """Documents that carry ``STATISTICS`` with ``base_failed``, ``distance2`` and ``kept``."""
    results = ["base_failed", "distance2", "kept"]
    own = F.struct(*(documents[f"`{c}`"] for c in documents.columns if c not in results)).alias("_own")
    known = measured(_blended(groups, models))
    rows = documents.select(own, breaks_limits().alias("base_failed"), *(c.alias(p) for p, c in _vector().items()))
    rows = rows.join(known, F.col(f"_own.`{lang}`").eqNullSafe(F.col("_lang"))
                     & F.col(f"_own.`{source}`").eqNullSafe(F.col("_source")), "left")
    judged = _with_distance(rows)
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance2") <= MAX_DISTANCE2, F.lit(True))
    return judged.withColumn("kept", kept).select("_own.*", *results)


def quality_verdicts(documents: DataFrame, text: str = "text", lang: str = "lang",
                     source: str = "source") -> DataFrame:
    """Every document, without its text, with its statistics and verdict."""
    described = with_statistics(documents, text).drop(text).checkpoint()
    return judge(described, *fit(described, lang, source), lang, source)


def keep_good(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The documents whose verdict is to keep them, with the columns they came with.

    Statistics are computed a second time on the way out: that costs less than shuffling all texts to meet a verdict.
    """
    described = with_statistics(documents.select(text, lang, source), text).drop(text).checkpoint()
    own = F.struct(*(documents[f"`{c}`"] for c in documents.columns)).alias("_document")
    rows = with_statistics(documents.select(own, F.col(text), F.col(lang), F.col(source)), text)
    return judge(rows, *fit(described, lang, source), lang, source).where("kept").select("_document.*")
