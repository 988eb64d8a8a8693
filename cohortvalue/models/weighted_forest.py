"""Class-weighted random forest that keeps predicted probabilities informative on imbalanced data.

MLlib prunes sibling leaves that predict the same class. When the majority class wins in nearly every leaf (most signups
buy nothing), whole trees collapse and every row gets the base rate. To prevent this, the majority class is downweighted
during training, and each leaf's counts are then divided by the class weights. Correcting the forest's averaged output
instead would underestimate the highest probabilities, because reweighting probabilities does not commute with averaging.
"""

from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, try_divide, zip_with

from cohortvalue.functions.frames import array_literal
from cohortvalue.runtime import new_shared_path
from cohortvalue.sources.folders import rename


def class_weights(class_sizes: Sequence[int]) -> list[float]:
    """Return weights that scale the majority class down to the second largest. Requires at least two non-empty classes.

    Fully balancing the classes would waste splits on products that only a few signups bought.
    """
    second_largest = sorted(class_sizes)[-2]
    return [second_largest / max(size, second_largest) for size in class_sizes]


def fit_weighted_forest(
    estimator: RandomForestClassifier, train_df: DataFrame, class_sizes: Sequence[int]
) -> RandomForestClassificationModel:
    """Fit a forest using ``class_weights``. The returned model's leaves hold unweighted class counts."""
    weights = class_weights(class_sizes)
    if min(weights) == 1:
        return estimator.fit(train_df)
    weighted_df = train_df.withColumn(
        "_weight", array_literal(weights, "double")[col("label").cast("int")]
    )
    return _restore_class_priors(
        train_df.sparkSession,
        estimator.setWeightCol("_weight").fit(weighted_df),
        weights,
    )


def _restore_class_priors(
    spark: SparkSession,
    forest: RandomForestClassificationModel,
    weights: Sequence[float],
) -> RandomForestClassificationModel:
    """Undo the class weighting in each node. Fitted trees are immutable, so this rewrites the saved Parquet nodes."""
    weighted_path = new_shared_path(spark, "weighted-forest")
    unweighted_path = new_shared_path(spark, "forest")
    forest.write().session(spark).save(weighted_path)
    counts = zip_with(
        "nodeData.impurityStats", array_literal(weights, "double"), try_divide
    )
    node = col("nodeData").withField("impurityStats", counts)
    node = node.withField("prediction", array_position(counts, array_max(counts)) - 1.0)
    spark.read.parquet(f"{weighted_path}/data").withColumn(
        "nodeData", node
    ).write.parquet(f"{unweighted_path}/data")
    for metadata_dir in ("metadata", "treesMetadata"):
        rename(
            spark,
            f"{weighted_path}/{metadata_dir}",
            f"{unweighted_path}/{metadata_dir}",
        )
    return RandomForestClassificationModel.read().session(spark).load(unweighted_path)
