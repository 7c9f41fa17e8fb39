"""Parser for adjacency lists with one ``page: target target ...`` line per page."""

import string
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.functions.evaluation import once
from emberloom.functions.text import negated_char_class, tokens
from emberloom.functions.vectors import has_no_nulls
from emberloom.session import checkpoint
from emberloom.sources.text import read_lines

_SEPARATORS = " \t:"
_INVALID_CHAR_PATTERN = negated_char_class(string.digits + _SEPARATORS + "+-")
# Only lines matching this pattern can be malformed, so validation skips parsing the rest.
_NEEDS_VALIDATION_PATTERN = (
    negated_char_class(string.digits + _SEPARATORS) + "|[0-9]{19}"
)


def _parse_page_ids() -> Column:
    """Parse the page IDs in ``line``, yielding null if a token is not a decimal 64-bit integer."""
    ids = tokens("line", _SEPARATORS).try_cast("array<bigint>")
    return F.when(~F.col("line").rlike(_INVALID_CHAR_PATTERN), ids)


@dataclass(frozen=True)
class AdjacencyTables:
    """Graph tables derived from a DataFrame of adjacency list lines.

    Lines with any invalid token are rejected. Duplicate lines, duplicate edges and self-loops are
    preserved. Set ``parse_once`` to checkpoint the parsed pages when reading multiple tables.
    """

    lines: DataFrame
    parse_once: bool = False

    @cached_property
    def pages(self) -> DataFrame:
        """The parsed adjacency list, with one ``(page_id, targets)`` row per valid line."""
        parsed = self.lines.select(once(_parse_page_ids()).alias("ids"))
        pages = parsed.filter(has_no_nulls("ids") & (F.size("ids") > 0)).select(
            F.get("ids", 0).alias("page_id"),
            F.slice("ids", 2, F.size("ids")).alias("targets"),
        )
        return checkpoint(pages) if self.parse_once else pages

    @property
    def links(self) -> DataFrame:
        """The edge list, with one ``(src, dst)`` row per link target."""
        return self.pages.selectExpr("page_id AS src", "explode(targets) AS dst")

    @property
    def graph(self) -> DataFrame:
        """The edge list plus a self-loop for each page, so a single scan covers all vertices."""
        dst_expr = "explode(array_prepend(targets, page_id)) AS dst"
        return self.pages.selectExpr("page_id AS src", dst_expr)

    @property
    def malformed(self) -> DataFrame:
        """The rejected lines. Lines with no tokens are neither valid nor malformed."""
        candidates = self.lines.filter(F.col("line").rlike(_NEEDS_VALIDATION_PATTERN))
        parsed = candidates.withColumn("ids", once(_parse_page_ids()))
        return parsed.filter(~has_no_nulls("ids")).drop("ids")


def read_adjacency(spark: SparkSession, path: str) -> AdjacencyTables:
    """Read an adjacency list from a file or directory."""
    return AdjacencyTables(read_lines(spark, path))
