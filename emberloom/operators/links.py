"""Page popularity metrics computed from a table of ``(src, dst)`` links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberloom.operators.joins import fits_broadcast
from emberloom.operators.ordering import rank_by_count, top_rows


def in_degree(links: DataFrame) -> DataFrame:
    """Return ``(page_id, in_links)`` for pages with inbound links, counting duplicate links."""
    return links.groupBy(F.col("dst").alias("page_id")).agg(
        F.count("*").alias("in_links")
    )


def orphan_pages(pages: DataFrame) -> DataFrame:
    """Return each distinct ``page_id`` with no inbound links, given ``(page_id, targets)`` rows.

    Uses one aggregation instead of an anti join. It scans the pages once, and partial aggregation
    reduces a heavily linked page to a single row per task.
    """
    exploded_ids = F.posexplode(F.array_prepend("targets", F.col("page_id"))).alias(
        "pos", "page_id"
    )
    max_positions = (
        pages.select(exploded_ids)
        .groupBy("page_id")
        .agg(F.max("pos").alias("last_position"))
    )
    return max_positions.filter(F.col("last_position") == 0).select("page_id")


def top_linked(links: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most linked pages as ``(place, page_id, in_links)``; higher ids win ties."""
    return top_rows(in_degree(links), n, F.desc("in_links"), F.desc("page_id"))


def parse_league(lines: DataFrame) -> DataFrame:
    """Parse distinct ``page_id`` values from lines that are exactly one canonical decimal id."""
    page_id = F.col("line").try_cast("bigint")
    valid_lines = lines.filter(page_id.cast("string") == F.col("line"))
    return valid_lines.select(page_id.alias("page_id")).distinct()


def league_in_degree(links: DataFrame, league: DataFrame) -> DataFrame:
    """Return the :func:`in_degree` of the pages in ``league``.

    A small league is broadcast to filter the links before aggregation. A large one is joined after
    aggregation, when each page is a single row and the join key is no longer skewed.
    """
    if fits_broadcast(league):
        members = F.broadcast(league.select(F.col("page_id").alias("dst")))
        return in_degree(links.join(members, "dst", "left_semi"))
    return in_degree(links).join(league, "page_id")


def league_rank(links: DataFrame, league: DataFrame) -> DataFrame:
    """Return ``(page_id, in_links, league_rank)`` for league members with inbound links.

    A page's rank is the number of those members with a lower in-degree.
    """
    return rank_by_count(league_in_degree(links, league), "in_links", "league_rank")


def adjacency_lists(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``out_links`` and the sorted ``targets`` array to distinct pages.

    Duplicate links are shuffled as one row with a count. A page's array must still fit in one row,
    so prefer the flat links table for downstream processing.
    """
    link_counts = links.groupBy("src", "dst").agg(F.count("*").alias("times"))
    target_counts = F.sort_array(F.collect_list(F.struct("dst", "times")))
    repeated_targets = F.transform(
        target_counts, lambda link: F.array_repeat(link.dst, link.times.cast("int"))
    )
    adjacency = link_counts.groupBy(F.col("src").alias("page_id")).agg(
        F.sum("times").alias("out_links"), F.flatten(repeated_targets).alias("targets")
    )
    return pages.join(adjacency, "page_id", "left").select(
        *pages.columns,
        F.coalesce("out_links", F.lit(0)).alias("out_links"),
        F.coalesce("targets", F.array()).alias("targets"),
    )
