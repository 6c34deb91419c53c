"""Runnable ingestion jobs over the landed point-of-sale lines of a folder:
``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import ingest as ops
from tillroll.operators import profile as profile_ops
from tillroll.operators import repair as repair_ops
from tillroll.operators import star as star_ops
from tillroll.operators.ingest_run import write_run
from tillroll.session import checkpoint_root, fresh_folder
from tillroll.sources.publish import stored
from tillroll.sources.sales_view import sales_detail
from tillroll.sources.tables import read_landed_lines, read_star, table_path


def _landed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed_lines(spark, table_path(base_dir, "pos_lines"))


def ingest_pos_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """A whole ingestion run into a new folder below the checkpoint root; returns its snapshot."""
    target = fresh_folder(spark, "ingestion")
    write_run(_landed(spark, base_dir), target)
    return spark.read.parquet(f"{target}/snapshot")


def ingest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _landed(spark, base_dir)
    checkpoint_root(spark)
    with stored(ops.judged_lines(raw), "judged-lines") as lines:
        return ops.ingest_audit(raw, lines).checkpoint()


def blank_required_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.blank_required_values(_landed(spark, base_dir))


def invalid_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.invalid_lines(_landed(spark, base_dir))


def exact_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.exact_duplicate_lines(_landed(spark, base_dir))


def conflicting_line_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.conflicting_line_ids(_landed(spark, base_dir))


def dependency_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.dependency_violations(_landed(spark, base_dir))


def measure_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.measure_mismatches(_landed(spark, base_dir))


def harmonise_order_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.harmonise_order_headers(_landed(spark, base_dir))


@contextmanager
def _snapshot(spark: SparkSession, base_dir: str, columns: list[str] = ops.CLEAN_COLUMNS) -> Iterator[DataFrame]:
    """Columns of the accepted lines, judged and cleaned once for all their readers within the block."""
    raw = _landed(spark, base_dir)
    with (stored(ops.judged_lines(raw), "judged-lines") as lines, stored(ops.file_verdicts(raw, lines), "verdicts") as verdicts,
          stored(ops.accepted_lines(raw, verdicts, lines).select(*columns), "snapshot") as snapshot):
        yield snapshot


def _of_snapshot(spark: SparkSession, base_dir: str, describe: Callable[[DataFrame], DataFrame],
                 columns: list[str] = ops.CLEAN_COLUMNS) -> DataFrame:
    """A small table about columns of the accepted lines; it is stored, as the lines are gone afterwards."""
    checkpoint_root(spark)
    with _snapshot(spark, base_dir, columns) as snapshot:
        return describe(snapshot).checkpoint()


def build_date_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return _of_snapshot(spark, base_dir, star_ops.build_date_dimension, ["date"])


def load_star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the accepted lines into a new star below the checkpoint root; returns its fact table, empty if refused."""
    target = fresh_folder(spark, "star")
    with _snapshot(spark, base_dir) as snapshot:
        try:
            star_ops.write_star(snapshot, target)
        except star_ops.SnapshotRefused:
            return spark.createDataFrame([], star_ops.star_fact(snapshot).schema)
    return spark.read.parquet(f"{target}/fact_sales")


def orphan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_star(spark, base_dir)
    return star_ops.orphan_keys(t["fact_sales"], t)


def schema_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return star_ops.schema_violations(read_star(spark, base_dir))


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _of_snapshot(spark, base_dir, profile_ops.profile_columns)


def profile_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return _of_snapshot(spark, base_dir, profile_ops.profile_numeric, profile_ops.NUMERIC_COLUMNS)


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _of_snapshot(spark, base_dir, profile_ops.iqr_outliers, profile_ops.NUMERIC_COLUMNS)


def top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return _of_snapshot(spark, base_dir, profile_ops.top_values, profile_ops.TOP_VALUE_COLUMNS)


def approx_profile_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_ops.approx_profile_quantiles(sales_detail(spark, base_dir))


def repair_fact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the repaired fact table and the quarantine to a new folder below the checkpoint root; returns the lines of both."""
    tables = read_star(spark, base_dir)
    return repair_ops.write_repaired(tables["fact_sales"], tables, fresh_folder(spark, "repaired"))
