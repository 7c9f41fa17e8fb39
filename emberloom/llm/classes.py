"""Equivalence classes of duplicates: connected components over groups of exact duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberloom.operators.components import connected_components
from emberloom.operators.joins import join_dimension
from emberloom.operators.link_chunks import CHUNK_LINKS
from emberloom.session import checkpoint, checkpoint_with_metrics


def duplicate_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the groups ``(vertex, copies, ...)`` that have duplicates, adding their ``class``.

    ``edges`` holds materialized ``(src, dst)`` rows without self-loops. A class is identified by
    its smallest vertex. Singleton rows, which make up most of a corpus, are filtered out here.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    edges = edges.coalesce(max(parallelism, edges.count() // CHUNK_LINKS))
    components = connected_components(edges).toDF("vertex", "class")
    duplicates = groups.join(components, "vertex", "left").filter(
        "class IS NOT NULL OR copies > 1"
    )
    return checkpoint(duplicates.withColumn("class", F.coalesce("class", "vertex")))


def with_component_ids(groups: DataFrame) -> DataFrame:
    """Add ``component_id``, each class's minimum ``first_id``, to :func:`duplicate_groups` rows."""
    component_ids = groups.groupBy("class").agg(F.min("first_id").alias("component_id"))
    component_ids, metrics = checkpoint_with_metrics(component_ids, rows=F.count("*"))
    return join_dimension(groups, component_ids, "class", rows=metrics["rows"])
