"""Tests for the primitives that distribute skewed and very large tables across tasks."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from emberloom.operators import batches, joins, summaries
from emberloom.operators.blocks import labelled_blocks
from emberloom.operators.matching import (
    DOT_PRODUCT,
    NEG_SQUARED_DISTANCE,
    find_top_matches,
)
from emberloom.operators.ordering import keys_at_positions, running_totals
from emberloom.operators.sampling import sample_rows, sample_with_replacement
from emberloom.operators.scaling import moments
from emberloom.session import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    checkpoint_with_metrics,
    make_unique_path,
    get_shared_dir,
)
from emberloom.sources.runs import start_run
from emberloom.sources.tables import create_small_df, create_df_from_arrays
from emberloom.sources.text import read_documents, write_documents
from tests.support import columns, get_physical_plan, create_points_df, rows, settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_matches_standard_join(spark, either_way, monkeypatch, how):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    keys = [1] * 50 + [None] * 20 + [99] * 20 + list(range(12))
    fact_df = create_small_df(
        spark, "key int, fact int", [(key, i % 4) for i, key in enumerate(keys)]
    )
    dim_df = create_small_df(
        spark, "key int, name string", [(key, f"n{key}") for key in range(8)]
    )
    assert rows(joins.join_dimension(fact_df, dim_df, "key", how)) == rows(
        fact_df.join(dim_df, "key", how)
    )


def test_join_dimension_avoids_hot_key_skew(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 10)
    fact_df = spark.range(0, 24_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.join_dimension(
            fact_df, spark.range(24_000).toDF("key"), "key"
        )
        partition_sizes = [
            size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 24_000
    assert max(partition_sizes) < 3_000


def test_fits_broadcast_accounts_for_long_strings_and_arrays(spark):
    wide_df = spark.range(3).selectExpr(
        "repeat('x', 200) AS text", "sequence(1, 25) AS numbers"
    )
    with settings(spark, {"spark.emberloom.broadcastBytes": "1000"}):
        assert joins.fits_broadcast(wide_df.select("text"))
        assert not joins.fits_broadcast(wide_df)


def test_running_totals_and_positions_use_key_order(spark):
    keys = np.random.default_rng(0).permutation(
        np.r_[np.arange(300), 2**62 + np.arange(200)]
    )
    df = create_df_from_arrays(spark, "key bigint, value bigint", keys, keys % 7)
    totals_df = running_totals(df, "key", total=F.col("value"))
    assert (
        columns(totals_df, "key")["total"].tolist()
        == np.cumsum(np.sort(keys) % 7).tolist()
    )
    assert keys_at_positions(df, "key", [1, 32, 301, 500, 501]) == [
        0,
        31,
        2**62,
        2**62 + 199,
    ]


def test_moments_are_accurate_with_multilevel_tree_aggregation(
    spark, small_batches, monkeypatch
):
    monkeypatch.setattr(summaries, "MAX_FAN_IN", 4)
    vectors = np.random.default_rng(0).normal(1e6, 1, (400, 3)) * [1, 0, 1] + [
        0,
        0.1,
        0,
    ]
    stats = moments(create_points_df(spark, vectors).repartition(20), 3)
    assert stats.count == 400
    assert stats.covariance == pytest.approx(np.cov(vectors.T, bias=True), abs=1e-8)
    assert stats.scaling.deviation[1] == 0


def test_blocks_are_recomputed_after_cache_is_cleared(spark):
    def sum_block(features, targets):
        return (features.sum() + targets.sum(),)

    with labelled_blocks(
        create_points_df(spark, np.ones((50, 2)), np.ones(50))
    ) as blocks:
        assert blocks.total(sum_block, 1.0) == (151.0,)
        spark.catalog.clearCache()
        assert blocks.mean(sum_block, 0.0) == (3.0,)


def test_blocks_from_skewed_input_are_rebalanced_across_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    num_rows = 4096 * num_cores
    num_partitions = 4 * num_cores
    ids_df = spark.range(
        0, num_rows * num_partitions, numPartitions=num_partitions
    ).filter(F.col("id") < num_rows)

    def count_rows_by_partition(features, _):
        return (
            len(features) * np.eye(num_partitions)[TaskContext.get().partitionId()],
        )

    points_df = ids_df.selectExpr("array(id) AS features", "1 AS target")
    batch_size_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1024"}
    with settings(spark, batch_size_conf), labelled_blocks(points_df) as blocks:
        (partition_sizes,) = blocks.total(
            count_rows_by_partition, np.zeros(num_partitions)
        )
    assert partition_sizes[partition_sizes > 0].tolist() == [4096] * num_cores


def test_cached_sparse_images_are_compressed_losslessly(spark):
    pixels = np.zeros((1000, 400), np.int16)
    pixels[:, 180:220] = np.random.default_rng(0).integers(-300, 300, (1000, 40))
    schema = "features array<smallint>, target bigint"
    images_df = create_df_from_arrays(spark, schema, pixels, np.arange(1000))
    with labelled_blocks(images_df) as blocks:
        (sums,) = blocks.total(
            lambda features, targets: (targets @ features,), np.zeros(400)
        )
        (cached_bytes,) = blocks._blocks.agg(F.sum(F.length("block"))).first()
    assert sums.tolist() == (np.arange(1000) @ pixels).tolist()
    assert cached_bytes < pixels.nbytes / 4


def _fail_first_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits every row."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retries_do_not_double_count(spark, output, tmp_path, small_batches):
    ids_df = _fail_first_attempt(spark.range(0, 60, numPartitions=3))
    points_df = ids_df.selectExpr("array(double(id)) AS features", "1D AS target")
    with start_run(spark, output) as run:
        assert run.write_table("ids", ids_df).count() == run.rows["ids"] == 60
    assert checkpoint_with_metrics(ids_df, total=F.sum("id"))[1] == {"total": 1770}
    assert moments(points_df, 1).count == 60
    with labelled_blocks(points_df) as blocks:
        assert blocks.mean(lambda features, _: (features.sum(),), 0.0) == (29.5,)
    documents_dir = str(tmp_path / "documents")
    write_documents(
        ids_df.selectExpr("string(id) AS file_name", "'x' AS text"), documents_dir
    )
    assert read_documents(spark, documents_dir).count() == 60


@pytest.mark.parametrize(
    "measure", [DOT_PRODUCT, NEG_SQUARED_DISTANCE], ids=["affinity", "closeness"]
)
def test_top_matches_equal_brute_force_search(spark, either_way, measure):
    rng = np.random.default_rng(0)
    queries = rng.integers(-1, 2, (25, 3))
    vectors = rng.integers(-1, 2, (40, 3)) / 1.0
    offsets = rng.integers(0, 2, 40) / 1.0
    schema = "match bigint, vector array<double>, offset double"
    candidates_df = create_df_from_arrays(
        spark, schema, np.arange(40), vectors, offsets
    ).repartition(3)
    matches_df = find_top_matches(
        create_points_df(spark, queries), candidates_df, 4, measure, tile_values=60
    )
    if measure is DOT_PRODUCT:
        scores = queries @ vectors.T + offsets
    else:
        scores = -np.square(queries[:, None] - vectors).sum(axis=2)
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :4]
    assert rows(matches_df) == [
        (q, rank + 1, c, scores[q, c]) for (q, rank), c in np.ndenumerate(top_indices)
    ]
    assert "Cartesian" not in get_physical_plan(
        matches_df
    ) and "NestedLoop" not in get_physical_plan(matches_df)


def test_sampling_is_independent_of_partitioning_and_row_order(spark):
    df = spark.range(200).selectExpr("id", "id % 4 AS size")
    shuffled_df = df.repartition(5).sortWithinPartitions(F.desc("id"))
    assert rows(sample_rows(df, ["id"], 20)) == rows(
        sample_rows(shuffled_df, ["id"], 20)
    )
    assert rows(sample_rows(df, ["id"], 20)) != rows(
        sample_rows(df, ["id"], 20, seed=1)
    )
    draws = rows(sample_with_replacement(df, "id", 3000, size="size"))
    assert draws == rows(sample_with_replacement(shuffled_df, "id", 3000, size="size"))
    assert [draw for draw, _, _ in draws] == list(range(1, 3001))
    population = {(key, element) for key in range(200) for element in range(key % 4)}
    assert {(key, element) for _, key, element in draws} == population


def test_intermediate_results_use_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert spark.conf.get(CHECKPOINT_DIR_KEY, shared_dir) == shared_dir
    assert shared_dir in make_unique_path(spark, "x")
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert rows(checkpoint(spark.range(2))) == [(0,), (1,)]


def test_cluster_requires_configured_checkpoint_dir():
    # Stub a cluster session with an empty configuration.
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
