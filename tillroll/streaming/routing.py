"""Continuous question routing.

Questions are read as a file stream in arrival order; repeated submissions
share a question id and are dropped by a stateful de-duplication on that id
(no watermark: a repeat is recognised however late it arrives, at the cost
of keeping one state entry per question id).  Each new question is routed
with the same column expression as the batch job and appended to a file
sink; the sink and the checkpoint together make the output exactly-once
across stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.questions import operation
from tillroll.sources.tables import QUESTIONS


def start_question_routing(spark: SparkSession, questions_path: str, sink_dir: str,
                           checkpoint_dir: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start routing the questions landing at ``questions_path`` into
    ``sink_dir`` (Parquet); progress is kept in ``checkpoint_dir``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    from tillroll.streaming.sources import stream_files
    questions = stream_files(spark, questions_path, QUESTIONS,
                             max_files_per_trigger=max_files_per_trigger)
    routed = questions.dropDuplicates(["question_id"]).select(
        "question_id", operation(F.col("question")).alias("operation"))
    writer = (routed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink_dir)


def read_routed(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The routed questions written so far (committed files only)."""
    return spark.read.parquet(sink_dir).select("question_id", "operation")


def routed_sink_folders(base: str) -> tuple[str, str]:
    return os.path.join(base, "routed"), os.path.join(base, "checkpoint")
