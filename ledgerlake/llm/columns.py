"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    when,
)


def words(text: Column) -> Column:
    """Split text into words. Null gives an empty array."""
    # In Java regexes, \S matches everything except the six ASCII whitespace characters.
    return regexp_extract_all(coalesce(text, lit("")), lit(r"\S+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each element wherever a lambda references it.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def one_based_indices(count: Column) -> Column:
    """Return the integers from 1 to ``count``, or an empty array if ``count`` is below 1."""
    return when(count >= 1, sequence(lit(1), count)).otherwise(
        array().cast("array<int>")
    )


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into one struct to avoid name collisions with temporary columns."""
    return struct(df["*"])


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same names."""
    packed = df.select(row_as_struct(df).alias("row"), struct_col.alias("results"))
    row = col("row")
    for name in packed.schema["results"].dataType.names:
        row = row.withField(name, col("results")[name])
    return packed.select(row.alias("row")).select("row.*")


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow DataFrame joined to documents on their unique key.

    The narrow side grows with the corpus, so it is never broadcast. Building a hash table per
    partition avoids sorting the documents.
    """
    return df.hint("shuffle_hash")
