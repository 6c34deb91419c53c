"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python function called per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() understands it: Unicode white space
# (non-breaking and other spaces included) plus the ASCII separator controls.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode white space included.

    ``trim`` by itself only removes ASCII spaces, so a value made of a non-breaking
    space would survive it and not count as blank.  A list of characters is
    far cheaper than a regular expression, and every landed value is stripped.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def collapse_ws(c: Column) -> Column:
    """Strip, then replace every inner run of white space by one space."""
    spaces = F.translate(strip_ws(c), WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.regexp_replace(spaces, " {2,}", " ")


def title_case(c: Column) -> Column:
    """Upper-case a letter that starts the value or follows a non-letter and
    lower-case every other letter.

    ``initcap`` only capitalises after spaces (``tamil-nadu`` stays
    ``Tamil-nadu``); here ``o'neil 3rd tamil-nadu`` becomes
    ``O'Neil 3Rd Tamil-Nadu``.  A space is put after every non-letter, so
    every letter that follows a non-letter starts a word for ``initcap``;
    then each non-letter drops the one space put after it.  All three steps
    are built-in expressions and stay inside generated code.  Values of letters
    and spaces, the most by far, need only ``initcap``.
    """
    spaced = F.regexp_replace(c, r"([^\p{L}])", "$1 ")
    return F.when(c.rlike(r"[^\p{L} ]"), F.regexp_replace(F.initcap(spaced), r"([^\p{L}]) ", "$1")).otherwise(F.initcap(c))


def clean_place(c: Column) -> Column:
    """Region, state, city and category: white space collapsed, title-cased.

    Most values are clean already, and to see that takes far less time than to clean them."""
    return F.when(c.rlike(r"\A[A-Z][a-z]*( [A-Z][a-z]*)*\z"), c).otherwise(title_case(collapse_ws(c)))


def is_blank(c: Column) -> Column:
    """True when the value is null or empty after stripping white space."""
    return c.isNull() | (strip_ws(c) == "")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or either side is null."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def pct_of(num: Column, den: Column) -> Column:
    """100 x num / den as double, null when den is 0 or either side is null."""
    return F.lit(100.0) * safe_ratio(num, den)


def pct_change(current: Column, previous: Column) -> Column:
    """100 x (current / previous - 1), null when previous is null or 0."""
    return F.lit(100.0) * (safe_ratio(current, previous) - F.lit(1.0))


def clip(c: Column, lo: float, hi: float) -> Column:
    """min(max(c, lo), hi) that keeps a null a null (``least``/``greatest``
    skip nulls, which would turn a missing value into a bound)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def week_end(d: Column) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding ``d``."""
    return F.date_add(d, F.lit(6) - F.weekday(d))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def date_key(d: Column) -> Column:
    """Calendar date as the integer YYYYMMDD."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
