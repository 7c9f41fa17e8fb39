"""Link analysis jobs for a directory of adjacency lists (``page: target target ...`` lines).

Every job quarantines malformed lines in its ``malformed_lines`` table and reports their count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.operators.components import connected_components
from emberloom.operators.links import (
    adjacency_lists,
    league_rank,
    orphan_pages,
    parse_league,
    top_linked,
)
from emberloom.operators.paths import shortest_paths
from emberloom.sources.adjacency import AdjacencyTables, read_adjacency
from emberloom.sources.runs import Run, start_run
from emberloom.sources.text import read_lines

# Sentinel distance for unreachable pages in text output.
UNREACHABLE = 2147483647


def _open_dump(run: Run, path: str) -> AdjacencyTables:
    tables = read_adjacency(run.spark, path)
    run.set_aside("malformed_lines", tables.malformed)
    return tables


def load_links(spark: SparkSession, adjacency: str, output: str) -> DataFrame:
    """Write validated page and link tables, and return each page's adjacency list."""
    with start_run(spark, output) as run:
        tables = _open_dump(run, adjacency)
        pages_df = tables.pages.groupBy("page_id").agg(F.count("*").alias("line_count"))
        return adjacency_lists(
            run.write_table("pages", pages_df), run.write_table("links", tables.links)
        )


def list_orphans(spark: SparkSession, adjacency: str, output: str) -> DataFrame:
    """Write the pages that have an adjacency line but no incoming links, one ID per line."""
    with start_run(spark, output) as run:
        tables = _open_dump(run, adjacency)
        orphans_df = run.write_table("orphans", orphan_pages(tables.pages))
        run.write_lines("orphans_text", orphans_df, "page_id")
    return orphans_df


def list_top_pages(
    spark: SparkSession, adjacency: str, output: str, n: int = 10
) -> DataFrame:
    """Write the ``n`` most linked pages as ``page<TAB>count`` lines."""
    with start_run(spark, output) as run:
        top_pages_df = top_linked(_open_dump(run, adjacency).links, n)
        return run.write_ranking("top_pages", top_pages_df, "page_id", "in_links")


def rank_league(
    spark: SparkSession, adjacency: str, league: str, output: str
) -> DataFrame:
    """Rank the pages in the ``league`` file by incoming links and write ``page<TAB>rank`` lines."""
    with start_run(spark, output) as run:
        members = parse_league(read_lines(spark, league))
        ranks_df = run.write_table(
            "ranks", league_rank(_open_dump(run, adjacency).links, members)
        )
        run.write_lines("ranks_text", ranks_df, "page_id", "league_rank")
    return ranks_df


def label_components(spark: SparkSession, adjacency: str, output: str) -> DataFrame:
    """Write ``page<TAB>component`` lines, labelling connected components by minimum page ID."""
    with start_run(spark, output) as run:
        tables = _open_dump(run, adjacency)
        components_df = run.write_table(
            "components", connected_components(tables.graph)
        )
        run.write_lines("components_text", components_df, "page_id", "component")
    return components_df


def measure_distances(
    spark: SparkSession, adjacency: str, source: int, output: str
) -> DataFrame:
    """Write ``page<TAB>distance`` lines with the shortest-path hop count from ``source``."""
    with start_run(spark, output) as run:
        tables = _open_dump(run, adjacency)
        distances_df = run.write_table(
            "distances", shortest_paths(tables.graph, source)
        )
        distance = F.coalesce("distance", F.lit(UNREACHABLE))
        run.write_lines("distances_text", distances_df, "page_id", distance)
    return distances_df
