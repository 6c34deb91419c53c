"""Column expressions and small-table handling shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

# A word is a run of characters other than the space and the five ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; null counts as an empty text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def measured(table: DataFrame) -> DataFrame:
    """``table``, stored in the checkpoint folder and cached, so that the planner knows its true size.

    Statistics tables (one row per source, group or block) are joined back to whole corpora.  Spark then broadcasts
    such a table only if its measured size is below the session's threshold and shuffles otherwise.  The checkpoint cuts
    the lineage, which would otherwise grow with every step of an iteration.
    """
    table = table.checkpoint().persist()
    table.count()
    return table


def one_row_each(table: DataFrame, rows: DataFrame, identity: str) -> DataFrame:
    """The rows of ``table`` that are to stay, one for each ``identity``.

    ``rows`` has the columns ``identity`` and ``kept`` for every row of the table; an identity stays if one of its rows is
    kept.  Identities may repeat but must not be null.  Only the wide rows of repeated identities are shuffled, unless
    there are too many identities to go to broadcast those concerned.
    """
    counted = rows.groupBy(identity).agg(F.count("*").alias("n"), F.max("kept").alias("stays"))
    special = measured(counted.where("n > 1 or not stays"))
    once = table.join(special.select(identity), identity, "left_anti")
    again = table.join(special.where("stays").select(identity), identity, "left_semi").dropDuplicates([identity])
    return once.unionByName(again)
