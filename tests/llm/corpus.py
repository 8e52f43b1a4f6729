"""Helpers for generating synthetic text and small document DataFrames."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion ly wh sh".split(),
    "de": "en ch ung ein sch keit lich ver ge be zu ä ö ü".split(),
}


def generate_words(seed: object, count: int, language: str = "en") -> list[str]:
    rng = random.Random(f"{seed}")
    return [
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def generate_prose(seed: object, count: int = 120, language: str = "en") -> str:
    """Generate text with ten words per sentence and three sentences per line."""
    words = generate_words(seed, count, language)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
