"""Jobs that train models on named columns of any table and apply them to other tables.

A feature column is numeric or a numeric array. A model is the output directory of its training
run, which also stores the scaling parameters and input column names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from emberloom.functions.vectors import finite_length, if_finite, is_finite_vector
from emberloom.jobs.arguments import Table
from emberloom.jobs.points import DEFAULT_DATASET
from emberloom.operators.bases import BASIS_SCHEMA, apply_bases, fit_bases
from emberloom.operators.metrics import accuracy_pct
from emberloom.operators.svm import ScaledSvmModel, scaled_svm_fit, with_prediction
from emberloom.sources.parameters import read_parameters
from emberloom.sources.runs import Run, start_run
from emberloom.sources.tables import column_named, create_small_df

_INPUTS_SCHEMA = "features array<string>, dataset string"


def _vector(table: DataFrame, features: Sequence[str]) -> Column:
    """Assemble the feature columns into one vector, raising if any is missing or non-numeric."""
    dtypes = {field.name: field.dataType for field in table.schema}
    arrays = []
    for name in features:
        is_array = isinstance(dtypes.get(name), ArrayType)
        if not isinstance(
            dtypes[name].elementType if is_array else dtypes.get(name), NumericType
        ):
            raise ValueError(f"The table has no numeric feature column {name!r}.")
        arrays.append(column_named(name) if is_array else F.array(column_named(name)))
    return F.concat(*(array.cast("array<double>") for array in arrays))


def _dataset(column_name: str | None) -> Column:
    return (
        column_named(column_name).cast("string")
        if column_name
        else F.lit(DEFAULT_DATASET)
    )


def _store_inputs(
    run: Run, features: Sequence[str], dataset: str | None = None
) -> None:
    run.write_table(
        "inputs",
        create_small_df(run.spark, _INPUTS_SCHEMA, [(list(features), dataset)]),
    )


def _load_inputs(spark: SparkSession, model: str) -> tuple[list[str], str | None]:
    return tuple(spark.read.schema(_INPUTS_SCHEMA).parquet(f"{model}/inputs").first())


def fit_table_bases(
    table: Table,
    output: str | None,
    features: Sequence[str] = ("features",),
    dataset: str | None = None,
    k: int = 2,
) -> DataFrame:
    """Write the scaling parameters and up to ``k`` principal components of the feature columns.

    Fits one basis per value of the ``dataset`` column, as described in :func:`fit_bases`.
    Reports the number of rows excluded from the fit.
    """
    vector = _vector(table, features).alias("features")
    points_df = table.select(_dataset(dataset).alias("dataset"), vector)
    with start_run(table.sparkSession, output) as run:
        _store_inputs(run, features, dataset)
        bases_df = run.write_table("bases", fit_bases(points_df, k))
        run.report(
            unusable_points=table.count()
            - (bases_df.agg(F.sum("examples")).first()[0] or 0)
        )
    return bases_df


def project_table(table: Table, model: str, output: str | None) -> DataFrame:
    """Write each row with its projection ``z`` onto a saved basis and reconstruction ``recovered``.

    Both columns are null for rows with no compatible basis. Reports the number of such rows.
    """
    spark = table.sparkSession
    observation = Observation()
    features, dataset = _load_inputs(spark, model)
    bases_df = spark.read.schema(BASIS_SCHEMA).parquet(f"{model}/bases")
    points_df = table.withColumns(
        {"_dataset": _dataset(dataset), "_vector": _vector(table, features)}
    )
    projected_df = apply_bases(points_df, bases_df, "_dataset", "_vector").drop(
        "_dataset", "_vector"
    )
    with start_run(spark, output) as run:
        observed_df = projected_df.observe(
            observation, F.count_if(F.isnull("z")).alias("unusable_points")
        )
        result_df = run.write_table("projected", observed_df)
        run.report(**observation.get)
    return result_df


def _classify_rows(
    table: DataFrame, features: Sequence[str], svm_model: ScaledSvmModel
) -> DataFrame:
    margin = if_finite("_vector", svm_model.width, svm_model.margin("_vector"))
    points_df = table.withColumn("_vector", _vector(table, features))
    return with_prediction(points_df.withColumn("margin", margin)).drop("_vector")


def train_table_svm(
    table: Table,
    output: str | None,
    features: Sequence[str] = ("features",),
    label: str = "target",
    c: float = 1.0,
) -> DataFrame:
    """Train and save a linear SVM on a table's standardized feature columns and 0/1 ``label``.

    Skips rows with any other label or without a finite feature vector of the most common length.
    Reports the skipped row count and training accuracy. Raises if either class has no valid rows.
    """
    target = column_named(label).try_cast("double").alias("target")
    points_df = table.select(_vector(table, features).alias("features"), target)
    has_valid_label = F.col("target").isin(0, 1)
    length = F.when(has_valid_label, finite_length("features"))
    row_count, width = points_df.agg(F.count("*"), F.mode(length, True)).first()
    train_df = points_df.filter(
        has_valid_label & is_finite_vector("features", width or 1)
    )
    label_counts = dict(train_df.groupBy("target").count().collect())
    if len(label_counts) < 2:
        raise ValueError(f"Training needs usable rows with both 0 and 1 in {label!r}.")
    with start_run(table.sparkSession, output) as run:
        svm_model = scaled_svm_fit(train_df, c)
        run.report(
            unusable_points=row_count - sum(label_counts.values()),
            train_accuracy_pct=accuracy_pct(
                _classify_rows(train_df, ["features"], svm_model), "target"
            ),
        )
        _store_inputs(run, features)
        return run.write_table("model", svm_model.to_table(run.spark))


def classify_table(table: Table, model: str, output: str | None) -> DataFrame:
    """Write each row with its ``margin`` and ``prediction`` using a saved SVM.

    Both columns are null for invalid features. Raises if a feature column is missing, or if the
    table has finite vectors but none matches the model's feature count.
    """
    spark = table.sparkSession
    features, _ = _load_inputs(spark, model)
    svm_model = ScaledSvmModel.from_table(read_parameters(spark, f"{model}/model"))
    vectors_df = table.select(_vector(table, features).alias("vector"))
    length = finite_length("vector")
    if (
        vectors_df.filter(length == svm_model.width).isEmpty()
        and not vectors_df.filter(length > 0).isEmpty()
    ):
        raise ValueError(
            f"The model takes {svm_model.width} features, and no row has that many."
        )
    with start_run(spark, output) as run:
        return run.write_table(
            "predictions", _classify_rows(table, features, svm_model)
        )
