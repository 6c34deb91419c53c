"""Selections of the sales view: an inclusive date range and exact equality
filters, validated before any plan is built."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Equality filters and their maximum lengths in characters.
FILTER_LIMITS = {
    "region": 128, "state": 128, "city": 128, "category": 128, "brand": 128,
    "product_id": 64, "promotion_id": 64,
}


@dataclass(frozen=True)
class Filters:
    """Optional filters of the sales view; ``None`` or ``''`` means absent."""

    start: dt.date | None = None
    end: dt.date | None = None
    region: str | None = None
    state: str | None = None
    city: str | None = None
    category: str | None = None
    brand: str | None = None
    product_id: str | None = None
    promotion_id: str | None = None

    @classmethod
    def from_mapping(cls, values: dict | None) -> "Filters":
        """Build from a mapping; unknown keys and invalid values are errors."""
        values = dict(values or {})
        known = {f.name for f in fields(cls)}
        unknown = sorted(set(values) - known)
        if unknown:
            raise ValueError(f"Unsupported filters: {', '.join(unknown)}")
        cleaned = {}
        for key, value in values.items():
            if value is None or value == "":
                continue
            if key in ("start", "end") and isinstance(value, str):
                value = dt.date.fromisoformat(value)
            cleaned[key] = value
        made = cls(**cleaned)
        made.validate()
        return made

    def validate(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError("start must be on or before end")
        for key, limit in FILTER_LIMITS.items():
            value = getattr(self, key)
            if value is not None and len(value) > limit:
                raise ValueError(f"{key} exceeds {limit} characters")

    def predicate(self) -> Column:
        """One boolean column: all present filters ANDed (true when none)."""
        preds = []
        if self.start:
            preds.append(F.col("date") >= F.lit(self.start))
        if self.end:
            preds.append(F.col("date") <= F.lit(self.end))
        for key in FILTER_LIMITS:
            value = getattr(self, key)
            if value not in (None, ""):
                preds.append(F.col(key) == F.lit(value))
        return reduce(lambda a, b: a & b, preds, F.lit(True))


def _day_key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def apply_filters(sales: DataFrame, filters: Filters | dict | None) -> DataFrame:
    """Restrict the sales view; the predicate reaches the Parquet scan of the
    fact and dimension tables through Catalyst's filter pushdown.

    A date range is also stated on the fact's integer day key (YYYYMMDD
    orders like the date), so the fact scan itself skips row groups and
    partitions outside the range instead of relying on the join with the
    calendar alone.
    """
    if not isinstance(filters, Filters):
        filters = Filters.from_mapping(filters)
    out = sales.where(filters.predicate())
    if "date_id" in sales.columns:
        if filters.start:
            out = out.where(F.col("date_id") >= F.lit(_day_key(filters.start)))
        if filters.end:
            out = out.where(F.col("date_id") <= F.lit(_day_key(filters.end)))
    return out
