"""Borrower segmentation by borrowing and repayment behaviour."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, least, lit, log, stddev_pop

from ledgerlake.concurrency import run_concurrently
from ledgerlake.functions.money import ratio
from ledgerlake.loans.borrowers import with_borrower_key
from ledgerlake.servicing.state import snapshot_loans
from ledgerlake.sources.storage import materialize, scratch_space

FEATURE_COLUMNS = ("log_loans", "mean_term", "repaid_share", "worst_days")

_WORST_DAYS_CAP = 180
# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9
# A single k-means run can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 4


def compute_behaviour_features(
    loans: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Compute each borrower's log loan count, mean term, repaid share and maximum days past due."""
    repaid_share = least(ratio(col("paid"), col("total_due")), lit(1.0))
    return (
        with_borrower_key(snapshot_loans(loans, payments, as_of))
        .groupBy("borrower_key")
        .agg(
            log(count("*")).alias("log_loans"),
            avg("term_months").alias("mean_term"),
            avg(repaid_share).alias("repaid_share"),
            least(F.max("days_past_due"), lit(_WORST_DAYS_CAP)).alias("worst_days"),
        )
    )


def segment_borrowers(
    borrowers: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add each borrower's ``segment`` using k-means clustering on the standardised features.

    Centroids are fitted to convergence on the distinct feature vectors, weighted by borrower count.
    Each borrower is then assigned to the nearest centroid.
    """
    borrowers = materialize(borrowers)
    stats = borrowers.agg(
        *(array(avg(c), stddev_pop(c)) for c in FEATURE_COLUMNS)
    ).first()
    standardised = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
        if stddev and stddev > _MIN_STDDEV
    ]
    if not standardised:
        return borrowers.withColumn("segment", lit(0))
    features = array_to_vector(array(*standardised)).alias("features")
    point_counts = (
        borrowers.groupBy(*FEATURE_COLUMNS)
        .count()
        .sortWithinPartitions(*FEATURE_COLUMNS)
    )
    # One init step per segment yields enough initial centroids even for tight, distant clusters.
    k_means = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        initSteps=num_segments,
        tol=1e-12,
    ).setMaxIter(200)
    with scratch_space(borrowers.sparkSession) as scratch:
        points = scratch.keep(point_counts.select(features, "count"))
        fit_tasks = [
            partial(k_means.fit, points, {k_means.seed: seed + n})
            for n in range(_NUM_RESTARTS)
        ]
        model = min(run_concurrently(scratch.spark, fit_tasks), key=_model_sort_key)
    return model.transform(borrowers.select("*", features)).drop("features")


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest training cost."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
