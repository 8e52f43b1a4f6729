"""Exact, deterministic stratified sampling."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from math import floor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, concat, lit, md5, row_number, when

_KEY_DIGITS = 32
# Each pass adds two hex digits to the prefix, splitting a band into 256 equal ranges.
_DIGITS_PER_PASS = 2


class _CutoffBand(NamedTuple):
    """The range of draw keys, identified by prefix, that contains a stratum's sample cutoff."""

    prefix: str
    rows: int
    wanted: int


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    fractions: Mapping[str, Fraction],
    key_col: str,
    seed: int,
    max_sorted_rows: int = 2_000_000,
) -> DataFrame:
    """Sample exactly floor(n x fraction) rows per stratum, taking the smallest ``draw_key`` values.

    ``draw_key`` is the MD5 of ``<seed>:<key>``, so the sample is reproducible and a larger fraction
    yields a superset. To avoid sorting a whole stratum, rows are counted per draw key prefix (band)
    to locate the cutoff, and that band is narrowed until a single task can sort it. Rows below the
    cutoff band are selected with a plain filter.
    """
    if not fractions or not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError("every stratum needs a fraction between 0 and 1")
    draw_key = col("draw_key")
    keyed_df = df.withColumn("draw_key", md5(concat(lit(f"{seed}:"), col(key_col))))
    cutoffs = dict.fromkeys(fractions, _CutoffBand("", 0, 0))

    def get_cutoff(field: str) -> Column:
        cases = [
            when(col(stratum_col) == name, getattr(cutoffs[name], field))
            for name in cutoffs
        ]
        return coalesce(*cases)

    for prefix_length in range(_DIGITS_PER_PASS, _KEY_DIGITS + 1, _DIGITS_PER_PASS):
        band_df = keyed_df.filter(draw_key.startswith(get_cutoff("prefix")))
        counts = sorted(
            band_df.groupBy(stratum_col, draw_key.substr(1, prefix_length))
            .count()
            .collect()
        )
        for name, fraction in fractions.items():
            prefix_counts = {
                prefix: count for stratum, prefix, count in counts if stratum == name
            }
            is_first_pass = prefix_length == _DIGITS_PER_PASS
            quota = (
                floor(sum(prefix_counts.values()) * fraction)
                if is_first_pass
                else cutoffs[name].wanted
            )
            cutoffs[name] = _find_cutoff_band(prefix_counts, quota)
        if all(band.rows <= max_sorted_rows for band in cutoffs.values()):
            break

    rank = row_number().over(Window.partitionBy(stratum_col).orderBy(draw_key, key_col))
    ranked_df = keyed_df.filter(draw_key.startswith(get_cutoff("prefix"))).withColumn(
        "_rank", rank
    )
    band_sample_df = ranked_df.filter(col("_rank") <= get_cutoff("wanted")).drop(
        "_rank"
    )
    return keyed_df.filter(draw_key < get_cutoff("prefix")).unionByName(band_sample_df)


def _find_cutoff_band(prefix_counts: Mapping[str, int], quota: int) -> _CutoffBand:
    for prefix, count in prefix_counts.items():
        if quota <= count:
            return _CutoffBand(prefix, count, quota)
        quota -= count
    return _CutoffBand("", 0, 0)
