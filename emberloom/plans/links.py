"""Page popularity and connected components of the link graph in the ``link_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from emberloom.operators.components import connected_components, summarize_components
from emberloom.operators.links import in_degree
from emberloom.operators.ordering import rank_by_count
from emberloom.sources.adjacency import AdjacencyTables
from emberloom.sources.tables import load_table

LINK_GRAPH_SQL = r"""
    accepted AS (
        SELECT TRY_CAST(tokens AS BIGINT[]) AS ids
        FROM (SELECT regexp_extract_all(line, '[^ \t:]+') AS tokens FROM link_lines)
        WHERE list_bool_and(list_transform(tokens, lambda token:
            regexp_full_match(token, '[+-]?[0-9]+') AND TRY_CAST(token AS BIGINT) IS NOT NULL))
    ),
    links AS (SELECT ids[1] AS src, unnest(ids[2:]) AS dst FROM accepted),
    vertices AS (SELECT DISTINCT unnest(ids) AS page_id FROM accepted),
    degrees AS (SELECT dst AS page_id, count(*) AS in_links FROM links GROUP BY dst)
"""

COMPONENTS_SQL = f"""
    WITH RECURSIVE {LINK_GRAPH_SQL},
    both_ways AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
    labelled(page_id, component) USING KEY (page_id) AS (
        SELECT page_id, page_id FROM vertices
        UNION ALL
        SELECT dst, min(changed.component)
        FROM labelled changed
        JOIN both_ways ON src = changed.page_id
        JOIN recurring.labelled known ON known.page_id = dst
        WHERE changed.component < known.component
        GROUP BY dst
    )
    SELECT page_id, component FROM labelled
"""

PAGE_POPULARITY_RANKS_SQL = f"""
    WITH {LINK_GRAPH_SQL}
    SELECT page_id, in_links, rank() OVER (ORDER BY in_links) - 1 AS popularity_rank FROM degrees
"""


def page_popularity_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked page's in-degree and its zero-based rank by ascending in-degree."""
    adjacency = AdjacencyTables(load_table(spark, data_dir, "link_lines"))
    return rank_by_count(in_degree(adjacency.links), "in_links", "popularity_rank")


COMPONENT_SUMMARY_SQL = f"""
    SELECT
        component,
        count(*) AS pages,
        coalesce(sum(in_links), 0)::BIGINT AS links,
        count(*) - count(in_links) AS orphans,
        first(page_id ORDER BY in_links DESC, page_id DESC) FILTER (in_links > 0) AS top_page
    FROM ({COMPONENTS_SQL})
    LEFT JOIN (WITH {LINK_GRAPH_SQL} SELECT * FROM degrees) USING (page_id)
    GROUP BY component
"""


def component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page, link and orphan counts and most linked page of each connected component."""
    adjacency = AdjacencyTables(
        load_table(spark, data_dir, "link_lines"), parse_once=True
    )
    return summarize_components(connected_components(adjacency.graph), adjacency.links)
