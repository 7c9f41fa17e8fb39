"""Clustering jobs for headerless CSV files with a name and numeric features on each line."""

from pyspark.sql import DataFrame

from emberloom.jobs.arguments import Lines
from emberloom.operators.batches import repartition_for_parallelism
from emberloom.operators.clustering import assign_clusters, cluster_members, kmeans
from emberloom.sources.parameters import create_parameter_table
from emberloom.sources.points import accepted, parse_named_points, write_points
from emberloom.sources.runs import Run, start_run


def _store_named_points(run: Run, lines: DataFrame, measures: int) -> DataFrame:
    fields = [f"measure{i}" for i in range(1, measures + 1)]
    return write_points(run, parse_named_points(lines, fields))


def load_named_points(
    lines: Lines, output: str | None, measures: int = 11
) -> DataFrame:
    """Parse and validate named points, storing accepted and rejected rows separately."""
    with start_run(lines.sparkSession, output) as run:
        return _store_named_points(run, lines, measures).drop("line", "verdict")


def cluster_named_points(
    lines: Lines,
    output: str | None,
    measures: int = 11,
    k: int = 4,
    max_iter: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Run k-means on the unscaled features of named points and write each cluster's member names.

    Returns ``(line_id, name, cluster)`` with 0-based cluster ids. The ``members`` table is
    partitioned by cluster. Malformed lines are quarantined and their count is reported.
    """
    with start_run(lines.sparkSession, output) as run:
        points = accepted(_store_named_points(run, lines, measures))
        centroids = kmeans(
            repartition_for_parallelism(points), "line_id", measures, k, max_iter, seed
        )
        assignments = assign_clusters(points, centroids)
        assignments = assignments.selectExpr(
            "line_id", "name", "cluster - 1 AS cluster"
        )
        run.write_table(
            "model", create_parameter_table(run.spark, {"centroids": centroids}, 1)
        )
        run.write_table(
            "members", cluster_members(assignments, "name"), partition_by=["cluster"]
        )
    return assignments
