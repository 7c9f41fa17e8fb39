"""Random forest training and prediction on ``(features, target)`` rows, using MLlib."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forest_fit(
    points: DataFrame,
    num_classes: int = 2,
    trees: int = 3,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 12345,
) -> RandomForestClassificationModel | None:
    """Fit a random forest to 0-based targets using Gini impurity; return None for empty input.

    Each split considers ``ceil(sqrt(number of features))`` features.
    """
    # Declaring the class count saves MLlib a pass and handles classes that have no rows.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    training_df = points.select(
        array_to_vector("features").alias("_vector"),
        F.col("target").alias("target", metadata=label_metadata),
    ).persist()
    classifier = RandomForestClassifier(
        featuresCol="_vector",
        labelCol="target",
        probabilityCol="",
        rawPredictionCol="",
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    try:
        if training_df.isEmpty():
            return None
        model = classifier.fit(training_df)
    finally:
        training_df.unpersist()
    # The training summary references the session, which Spark 4.1 cannot serialize once any metric
    # has been observed in it. The Python API has no way to drop the summary.
    model._java_obj.setSummary(points.sparkSession._jvm.scala.Option.empty())
    return model


def forest_predict(
    points: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Add a ``prediction`` column, defaulting to class 0 when ``model`` is None."""
    if model is None:
        return points.withColumn("prediction", F.lit(0))
    scored = model.transform(points.withColumn("_vector", array_to_vector("features")))
    return scored.withColumn("prediction", F.col("prediction").cast("int")).drop(
        "_vector"
    )
