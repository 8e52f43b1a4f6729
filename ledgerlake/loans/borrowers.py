"""Borrower identity resolution. The origination system does not provide a borrower id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    max_by,
    sha2,
    struct,
    substring_index,
)

from ledgerlake.functions.text import blank_to_null, normalize_phone
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.similarity import join_within_two_edits

_LATEST_DETAIL_COLUMNS = (
    "first_name",
    "last_name",
    "dob",
    "email",
    "phone",
    "risk_tier",
)


def with_borrower_key(loans: DataFrame) -> DataFrame:
    """Add the ``borrower_key`` and ``key_basis`` columns.

    The key is a hash of the national id, falling back to name and birth date, then to the loan id.
    Loans whose PII has been erased keep their previous key, taken from the ``retained`` column.
    """
    natural_key = coalesce(
        concat(lit("psn:"), "psn"),
        concat(lit("name:"), _full_name("|"), lit("|"), col("dob").cast("string")),
        concat(lit("loan:"), "loan_id"),
    )
    key_columns = {
        "borrower_key": sha2(natural_key, 256),
        "key_basis": substring_index(natural_key, ":", 1),
    }
    if "retained" in loans.columns:
        key_columns = {
            name: coalesce(f"retained.{name}", value)
            for name, value in key_columns.items()
        }
    return loans.withColumns(key_columns)


def build_borrower_dimension(loans: DataFrame) -> DataFrame:
    """Return one row per borrower, with attributes from their latest loan."""
    latest = max_by(
        struct(*_LATEST_DETAIL_COLUMNS), struct("origination_date", "loan_id")
    )
    return (
        with_borrower_key(loans)
        .groupBy("borrower_key", "key_basis")
        .agg(
            latest.alias("latest"),
            F.min("origination_date").alias("first_loan_date"),
            count("*").alias("loan_count"),
        )
        .select(
            "borrower_key", "key_basis", "latest.*", "first_loan_date", "loan_count"
        )
    )


def match_unidentified(borrowers: DataFrame) -> DataFrame:
    """Fuzzy-match each name-keyed borrower to the closest borrower with a national id.

    Birth dates must be equal and names within an edit distance of two. Each distinct combination
    of name and birth date is compared only once.
    """
    named_borrowers = borrowers.select(
        "borrower_key", "key_basis", "dob", _full_name(" ").alias("name")
    ).dropna()
    unidentified = named_borrowers.filter(col("key_basis") == "name").drop("key_basis")
    identified = (
        named_borrowers.filter(col("key_basis") == "psn")
        .groupBy("dob", col("name").alias("known_name"))
        .agg(F.min("borrower_key").alias("matched_key"), count("*").alias("namesakes"))
    )
    distinct_names = unidentified.select("dob", "name").distinct()
    # The fuzzy join fans out rows, so exclude the wide borrower keys and join them back afterwards.
    join_keys = ["dob", "known_name"]
    best_matches = (
        join_within_two_edits(
            distinct_names, identified.select(*join_keys), ["dob"], "name", "known_name"
        )
        .join(identified, join_keys)
        .groupBy("dob", "name")
        .agg(
            F.min(struct("distance", "matched_key"))["matched_key"].alias(
                "matched_key"
            ),
            F.min("distance").alias("name_distance"),
            F.sum("namesakes").alias("candidates"),
        )
    )
    return lookup_join(unidentified, best_matches, ["dob", "name"]).drop("dob", "name")


def build_identity_clusters(loans: DataFrame) -> DataFrame:
    """Cluster loans that are transitively linked by shared national ids, emails or phones."""
    identifiers = array(
        concat(lit("psn:"), "psn"),
        concat(lit("email:"), "email"),
        concat(lit("phone:"), normalize_phone("phone")),
    )
    edges = loans.select(
        col("loan_id").alias("node"), explode(identifiers).alias("link")
    )
    components = connected_components(edges.dropna()).withColumnRenamed(
        "node", "loan_id"
    )
    members = loans.join(components, "loan_id", "left").select(
        "loan_id", "psn", coalesce("component", "loan_id").alias("component")
    )
    clusters = members.groupBy("component").agg(
        F.min("loan_id").alias("cluster_id"),
        count("*").alias("cluster_loans"),
        count_distinct("psn").alias("cluster_psns"),
    )
    return lookup_join(members.drop("psn"), clusters, ["component"]).drop("component")


def _full_name(separator: str) -> Column:
    """Concatenate the trimmed, lowercased first and last names; null if either is blank."""
    first, last = (lower(blank_to_null(part)) for part in ("first_name", "last_name"))
    return concat(first, lit(separator), last)
