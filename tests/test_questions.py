import datetime as dt
import random
import re

import pytest
from pyspark.sql import DataFrame
from tillroll.sources.tables import QUESTIONS


def _questions(spark, texts, **filters):
    # Question texts are made up for these tests.
    rows = []
    for i, text in enumerate(texts):
        row = {f.name: None for f in QUESTIONS.fields}
        row.update(question_id=f"q{i}", asked_at=dt.datetime(2025, 1, 1), question=text, **filters)
        rows.append(tuple(row[f.name] for f in QUESTIONS.fields))
    return spark.createDataFrame(rows, QUESTIONS)


def test_every_question_gets_an_answer(spark, sf_small):
    from tillroll.plans import report
    from tillroll.sources.tables import read_table
    answers = report.answer_questions(spark, sf_small).collect()
    asked = {r.question_id for r in read_table(spark, sf_small, "questions").collect()}
    assert {r.question_id for r in answers} == asked and len(answers) == len(asked)
    assert all(r.answer for r in answers)
