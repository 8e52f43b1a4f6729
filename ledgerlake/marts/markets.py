"""Mapping of lending currencies to markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.joins import lookup_join
from ledgerlake.schemas import CURRENCY

UNMAPPED_MARKET = "Unmapped"

# Default lending currencies and locations by market, for sources without a currency lookup.
STANDARD_MARKETS = {
    "Local": {"PHP": "Philippines"},
    "Southeast Asia": {
        "SGD": "Singapore",
        "MYR": "Malaysia",
        "IDR": "Indonesia",
        "THB": "Thailand",
        "VND": "Vietnam",
    },
    "Rest of Asia": {
        "JPY": "Japan",
        "KRW": "South Korea",
        "HKD": "Hong Kong",
        "TWD": "Taiwan",
        "INR": "India",
    },
    "Global": {
        "USD": "USA",
        "EUR": "Eurozone",
        "GBP": "United Kingdom",
        "AUD": "Australia",
    },
}


def build_standard_currencies(spark: SparkSession) -> DataFrame:
    """The standard markets as a currency list."""
    rows = [
        (currency, location, market)
        for market, locations in STANDARD_MARKETS.items()
        for currency, location in locations.items()
    ]
    return spark.createDataFrame(rows, CURRENCY)


def with_market(df: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add the ``market`` of each row's currency."""
    joined = lookup_join(
        df, currencies.select("currency", "market"), ["currency"], "left"
    )
    return joined.fillna({"market": UNMAPPED_MARKET})
