"""Predict missing catalog attributes: part category, set theme and release year.

Every result includes the true label and marks held-out rows as ``test``, so a model's accuracy
can be computed directly from its output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import fold_text
from starforge.learning.evidence import classify, regress
from starforge.operators.frames import filter_not_null, rename_columns
from starforge.operators.ordering import sorted_distinct
from starforge.plans.entities import ELEMENT_KEY, distinct_sets, join_lines_to_sets
from starforge.storage.scratch import materialize
from starforge.storage.tasks import limit_task_size


def predict_part_category(parts: DataFrame) -> DataFrame:
    """Predict each part's category from its name tokens, leading token and material."""
    parts = rename_columns(filter_not_null(parts, "part_num"), {"part_num": "key"})
    tokens = F.regexp_extract_all(fold_text(F.col("name")), F.lit(r"[\p{L}\p{M}]+"), 0)
    prefixed_features = F.array(
        F.concat(F.lit("leading:"), F.get("words", 0)),
        F.concat(F.lit("material:"), fold_text(F.col("part_material"))),
    )
    features = parts.withColumn("words", F.coalesce(tokens, F.array())).select(
        "key", F.explode(F.concat("words", prefixed_features)).alias("feature")
    )
    examples = parts.groupBy("key").agg(F.min("part_cat_id").alias("label"))
    predictions = classify(
        examples, materialize(filter_not_null(features, "feature").distinct())
    )
    return rename_columns(predictions, {"key": "part_num"})


def predict_set_theme(
    sets: DataFrame, inventories: DataFrame, lines: DataFrame
) -> DataFrame:
    """Predict each set's theme from the parts and colors in its inventories."""
    with limit_task_size(sets, inventories, lines):
        predictions = materialize(
            classify(
                *_build_set_examples_and_features(sets, inventories, lines, "theme_id")
            )
        )
    return rename_columns(predictions, {"key": "set_num"})


def estimate_set_year(
    sets: DataFrame, inventories: DataFrame, lines: DataFrame
) -> DataFrame:
    """Estimate each set's release year from the parts and colors in its inventories."""
    with limit_task_size(sets, inventories, lines):
        estimates = materialize(
            regress(*_build_set_examples_and_features(sets, inventories, lines, "year"))
        )
    return rename_columns(estimates, {"key": "set_num"})


def _build_set_examples_and_features(
    sets: DataFrame, inventories: DataFrame, lines: DataFrame, label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return examples (sets that have part lines) and features (their hashed parts and colors)."""
    feature_hashes = F.array(*[F.xxhash64(F.lit(name), name) for name in ELEMENT_KEY])
    features = join_lines_to_sets(sets, inventories, lines).select(
        F.col("set_num").alias("key"), F.explode(feature_hashes).alias("feature")
    )
    features = materialize(sorted_distinct(features))
    examples = distinct_sets(sets).select("set_num", label_col).toDF("key", "label")
    return examples.join(features.select("key").distinct(), "key"), features
