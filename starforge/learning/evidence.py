"""Supervised models represented as tables of per-feature weights.

The feature vocabulary (e.g. all part numbers) grows with the data, so each model is a DataFrame,
trained with an aggregation and applied with a join. Sums use integer arithmetic, so results do
not depend on partitioning.

``examples`` has a unique ``key`` and a nullable ``label``. ``features`` has distinct rows
of ``key`` and ``feature``. Results have ``key``, ``label``, ``split`` and ``predicted``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.groups import keep_first
from starforge.operators.joins import split_join
from starforge.storage.scratch import materialize, ensure_size_stats

# Labeled keys whose MD5 digest starts with one of these form the test set (about 3/16).
TEST_HASH_PREFIXES = ("0", "1", "2")
# Training keys with one of these digest prefixes form the validation set used for tuning.
VALIDATION_HASH_PREFIXES = ("3", "4", "5")

WEIGHT_EXPONENT = 2

_WEIGHT_SCALE = 1_000_000


@dataclass(frozen=True)
class WeightingConfig:
    """Thresholds and smoothing for the classifier's feature weights.

    A feature contributes to a label only if at least ``min_label_share`` of its examples have that
    label and its weight is at least ``min_weight``. ``smoothing`` is a pseudocount added to the
    feature's example count to downweight rare features.
    """

    min_label_share: float = 0.05
    min_weight: float = 0.2
    smoothing: float = 2


def with_split(examples: DataFrame) -> DataFrame:
    """Add a ``split`` column: unlabeled for null labels, otherwise test or train by key hash."""
    split = (
        F.when(F.col("label").isNull(), "unlabeled")
        .when(_has_hash_prefix(TEST_HASH_PREFIXES), "test")
        .otherwise("train")
    )
    return examples.select("key", "label", split.alias("split"))


def classify(
    examples: DataFrame,
    features: DataFrame,
    weighing: WeightingConfig = WeightingConfig(),
) -> DataFrame:
    """Predict the label with the highest total feature weight for each example.

    A weight is the smoothed P(label | feature) times the log of its lift over the label's prior.
    Examples with no weighted features fall back to the most frequent training label.
    """
    examples, train = _split_examples(examples)
    priors = train.groupBy("label").agg(F.count("*").alias("label_rows"))

    feature_rows = F.sum("count").over(Window.partitionBy("feature"))
    label_share = F.col("count") / F.col("feature_rows")
    lift = label_share * train.agg(F.count("*")).scalar() / F.col("label_rows")
    weight = F.col("count") / (F.col("feature_rows") + weighing.smoothing) * F.log(lift)
    counts = split_join(features, train, "key").groupBy("feature", "label").count()
    counts = counts.withColumn("feature_rows", feature_rows)
    candidates = counts.filter(label_share >= weighing.min_label_share)
    model = materialize(
        split_join(candidates, priors, "label")
        .filter(weight >= weighing.min_weight)
        .select(
            "feature",
            F.col("label").alias("predicted"),
            _to_fixed_point(weight).alias("weight"),
        )
    )

    scores = (
        split_join(features, model, "feature")
        .groupBy("key", "predicted")
        .agg(F.sum("weight").alias("weight"))
    )
    predictions = keep_first(scores, ["key"], [F.desc("weight"), "predicted"])
    majority_label = (
        priors.orderBy(F.desc("label_rows"), "label").limit(1).select("label")
    )
    return _with_predictions(examples, predictions, majority_label)


def regress(
    examples: DataFrame, features: DataFrame, sharpness: float = WEIGHT_EXPONENT
) -> DataFrame:
    """Estimate an integer label as a weighted average of per-feature mean training labels.

    Each feature is weighted by its smoothed inverse label variance raised to ``sharpness``. The
    estimate is an average of means, so it stays within the range of the training labels.
    """
    examples, train = _split_examples(examples)
    label = F.col("label")
    feature_stats = (
        split_join(features, train, "key")
        .groupBy("feature")
        .agg(
            F.count("*").alias("n"),
            _exact_sum(label).alias("sum"),
            _exact_sum(label**2).alias("squares"),
        )
    )
    mean = F.col("sum") / F.col("n")
    sum_sq_deviations = F.greatest(F.col("squares") - F.col("sum") * mean, F.lit(0.0))
    # Use the global variance as a pseudo-observation to avoid overweighting features seen once.
    global_variance = train.agg(F.ceil(F.var_pop("label") + 0.5)).scalar()
    precision = (
        F.col("n")
        / (sum_sq_deviations + F.col("n") + global_variance)
        * global_variance
    )
    weight = _to_fixed_point(precision**sharpness)
    model = feature_stats.select("feature", mean.alias("mean"), weight.alias("weight"))

    estimate = _exact_sum(F.col("mean") * F.col("weight")) / _exact_sum(F.col("weight"))
    estimates = (
        split_join(features, ensure_size_stats(model), "feature")
        .groupBy("key")
        .agg(
            F.least(F.greatest(estimate, F.min("mean")), F.max("mean")).alias(
                "predicted"
            )
        )
    )
    return _with_predictions(examples, estimates, train.agg(F.avg("label")))


def validate(
    model: Callable[[DataFrame, DataFrame], DataFrame],
    examples: DataFrame,
    features: DataFrame,
) -> DataFrame:
    """Return ``key``, ``label`` and ``predicted`` for the validation subset of the training set.

    The model is fit on the remaining training examples and never sees the test set. Tune
    hyperparameters on this result to keep the final test evaluation unbiased.
    """
    train = with_split(examples).filter(F.col("split") == "train").drop("split")
    is_validation = _has_hash_prefix(VALIDATION_HASH_PREFIXES)
    predictions = model(
        train.withColumn("label", F.when(~is_validation, F.col("label"))), features
    )
    return train.filter(is_validation).join(
        predictions.select("key", "predicted"), "key"
    )


def _has_hash_prefix(prefixes: tuple[str, ...]) -> Column:
    return F.substring(F.md5("key"), 1, 1).isin(*prefixes)


def _split_examples(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all examples with a ``split`` column, and the training subset to fit on."""
    examples = materialize(with_split(examples))
    return examples, examples.filter(F.col("split") == "train").drop("split")


def _exact_sum(value: Column) -> Column:
    """Round values to integers and sum them exactly, using decimals to avoid overflow."""
    return F.sum(value.cast("decimal(38, 0)")).cast("double")


def _to_fixed_point(weight: Column) -> Column:
    return F.ceil(weight * _WEIGHT_SCALE)


def _with_predictions(
    examples: DataFrame, predictions: DataFrame, default: DataFrame
) -> DataFrame:
    predicted = F.coalesce("predicted", default.scalar()).alias("predicted")
    return examples.join(predictions, "key", "left").select(
        "key", "label", "split", predicted
    )
