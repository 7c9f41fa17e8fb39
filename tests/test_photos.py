"""Tests for pixel partitioning and the per-pixel cost of colour quantization."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberloom.operators.clustering import quantize
from emberloom.operators.photos import explode_pixels, repartition_pixels
from emberloom.plans.pictures import palette_quantize
from emberloom.sources.parameters import create_parameter_table
from emberloom.sources.tables import SCHEMAS, create_small_df
from tests.support import columns, rows, settings


def _generate_pixel_values(num_pixels):
    return np.random.default_rng(num_pixels).integers(256, size=3 * num_pixels).tolist()


@pytest.mark.parametrize(
    "sizes", [[200_000], [2_000] * 100], ids=["large photo", "full file"]
)
def test_palette_quantize_balances_pixels_across_partitions(spark, tmp_path, sizes):
    photos = [
        (n, "photos", 1, size, _generate_pixel_values(size), None)
        for n, size in enumerate(sizes)
    ]
    create_small_df(spark, SCHEMAS["pictures"], photos).write.parquet(
        f"{tmp_path}/pictures.parquet"
    )
    palette_df = create_parameter_table(
        spark, {"palette": 255 * np.eye(3)}, first_column=1
    )
    palette_df.write.parquet(f"{tmp_path}/model_weights.parquet")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_ids_df = palette_quantize(spark, str(tmp_path)).select(
            F.spark_partition_id().alias("task")
        )
        row_counts = np.bincount(columns(partition_ids_df, "task")["task"])
    assert (
        row_counts.sum() == sum(sizes)
        and row_counts.max() < 2 * np.median(row_counts) < sum(sizes) / 2
    )


def test_repartition_pixels_preserves_pixels_and_indices(spark):
    photos = [
        (size, _generate_pixel_values(size))
        for size in (1, 1023, 1024, 1025, 2048, 5000)
    ]
    photos += [
        (None, _generate_pixel_values(1030)),
        (1, _generate_pixel_values(1)),
        (1, _generate_pixel_values(2)),
        (2, None),
    ]
    photos += [(3, [*_generate_pixel_values(1024), 7]), (4, [1, None, 3])]
    df = create_small_df(spark, "picture_id bigint, pixels array<smallint>", photos)
    assert repartition_pixels(df).dtypes == explode_pixels(df).dtypes
    assert rows(repartition_pixels(df)) == rows(explode_pixels(df))
    assert repartition_pixels(df.limit(0)).count() == 0


def test_quantize_codegen_stays_within_jit_method_size_limit(spark, capsys):
    pixels_df = create_small_df(
        spark, "features array<smallint>", [([n] * 3,) for n in range(16)]
    )
    quantized_df = quantize(pixels_df, np.repeat(np.arange(16), 3).reshape(16, 3))
    quantized_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert max(map(int, method_sizes)) <= 8000
    with settings(spark, {"spark.sql.codegen.fallback": "false"}):
        assert rows(quantized_df.filter("cluster = 3")) == [([2.0] * 3, 3)]


def test_malformed_pixels_get_null_cluster(spark):
    malformed = [None, [], [1, 2], [1, 2, 3, 4], [1, None, 3]]
    data = list(enumerate([*malformed, [5, 5, 5], [6, 6, 6]])) + [
        (6, [6, 6, 6]),
        (None, [0, 0, 0]),
    ]
    pixels_df = create_small_df(spark, "id int, features array<smallint>", data)
    quantized_df = quantize(pixels_df, np.array([[0, 0, 0], [10, 10, 10]])).drop(
        "features"
    )
    unassigned = [(pixel_id, None) for pixel_id in range(len(malformed))]
    assert rows(quantized_df) == [(None, 1), *unassigned, (5, 1), (6, 2), (6, 2)]
