"""A logistic regression classifier that trains with a single pass over the input data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgerlake.sources.storage import Folder, WorkFolder, scratch_space

# Feature hashing fixes the model size regardless of the cardinality of categorical features.
_NUM_HASHED_FEATURES = 1 << 13
# Precision of the coefficient prior: a unit change in a feature shifts the log odds by about 0.3.
_PRIOR_PRECISION = 10.0
_SUCCESS_MARKER = "_saved"


class MissingModel(LookupError):
    """Raised when a model has no saved version."""


def discretize_sql(
    expression: str, centre: float, step: float, bounds: Sequence
) -> str:
    """Return SQL that discretizes a number into a whole number of steps from ``centre``.

    Nulls are imputed with ``centre``, and out-of-range values are clamped to ``bounds``.
    """
    clamped = (
        f"least(greatest(coalesce({expression}, {centre}), {bounds[0]}), {bounds[1]})"
    )
    return f"round((double({clamped}) - {centre}) / {step})"


def fit(examples: DataFrame, features: Mapping[str, str], label: str) -> PipelineModel:
    """Fit a ridge logistic regression of a boolean label on categorical and discretized features.

    Each feature is a SQL expression that is stored in the model pipeline. These features have few
    distinct combinations, so the examples are aggregated to one weighted row per combination.
    Optimizing over the weighted rows gives the same model as optimizing over the full dataset.
    """
    feature_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in features.items()
    )
    preprocessor = SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__")
    counts = (
        preprocessor.transform(examples)
        .groupBy(*features, col(label).cast("double").alias("_label"))
        .agg(count("*").cast("double").alias("_weight"))
    )
    # A pseudo-count of 0.5 per class keeps the estimate defined if either or both are absent.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("_label"), lit(0.5).alias("_weight")
    )
    hasher = FeatureHasher(
        inputCols=list(features),
        outputCol="_features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    with scratch_space(examples.sparkSession) as scratch:
        weighted = scratch.keep(counts.unionByName(prior, allowMissingColumns=True))
        regression = LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            weightCol="_weight",
            probabilityCol="_probability",
            family="binomial",
            standardization=False,
            regParam=_PRIOR_PRECISION / weighted.agg(F.sum("_weight")).first()[0],
        )
        return PipelineModel(
            [preprocessor, hasher, regression.fit(hasher.transform(weighted))]
        )


def save(model: PipelineModel, versions: Folder) -> None:
    """Save a model as a new timestamped version, keeping earlier versions."""
    version_dir = WorkFolder(versions, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
    model.save(version_dir.path)
    version_dir.write_text(_SUCCESS_MARKER, "")


def load_latest_model(versions: Folder) -> PipelineModel:
    """Load the latest model version that has a success marker, skipping incomplete saves."""
    for name in reversed(versions.names()):
        if (versions / name).has_file(_SUCCESS_MARKER):
            return PipelineModel.load((versions / name).path)
    raise MissingModel(f"no model is saved in {versions.path}")


def score(rows: DataFrame, model: PipelineModel, name: str) -> DataFrame:
    """Add the predicted probability of the positive class as column ``name``."""
    probability = vector_to_array("_probability")[1].alias(name)
    return model.transform(rows).select(*rows.columns, probability)
