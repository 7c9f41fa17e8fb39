"""Apply URL allow and block rules without joining pages to the rules table.

A rule's key is its host concatenated with its path. Each URL generates a few candidate keys that a
matching rule could have. A Bloom filter cascade built over all candidate keys in the corpus then
provides an exact membership test for rule keys that runs inside a projection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberloom.llm.bloom import BloomCascade
from emberloom.llm.frames import ascii_lower, bind, unwrap_rows, wrap_rows

ALLOW, BLOCK = "allow", "block"
MAX_RULE_SHAPES = 10_000
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, after the first ``://`` and up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def _prepare_rules(rules: DataFrame) -> DataFrame:
    normalized_rules = rules.select(
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    is_well_formed = F.col("host").rlike(r"\A[^/]+\z") & F.col("path").rlike(
        r"\A(/|\z)"
    )
    valid_rules = normalized_rules.filter(
        is_well_formed & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return valid_rules.withColumn("key", F.concat("host", "path"))


def _candidate_keys(rules: DataFrame) -> Column:
    """Build candidate rule keys from a URL's ``host`` suffixes and ``path`` prefixes.

    A key is generated for each distinct (host label count, path length) pair in the rules. A rule
    matches the URL if and only if its key is among the candidates.
    """
    shapes = rules.select(F.size(F.split("host", r"\.")), F.length("path")).distinct()
    shapes = sorted(shapes.limit(MAX_RULE_SHAPES + 1).collect())
    if len(shapes) > MAX_RULE_SHAPES:
        raise ValueError(
            f"Rules have over {MAX_RULE_SHAPES:,} pairs of host and path lengths."
        )
    shapes_sql = ", ".join(
        f"array({num_labels}, {length})" for num_labels, length in shapes
    )

    def build_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return F.concat(domain, F.left("path", shape[1]))

    return F.array_distinct(
        F.transform(F.expr(f"array({shapes_sql})").cast("array<array<int>>"), build_key)
    )


def _longest_match(keys: Column) -> Column:
    def build_sort_key(key: Column) -> Column:
        host_length = F.length(F.substring_index(key, "/", 1))
        return F.struct(
            F.length(key).alias("length"), host_length.alias("host"), key.alias("key")
        )

    return F.array_max(F.transform(keys, build_sort_key))["key"]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has columns ``(host, path, verdict)``. A rule matches URLs on its host or any subdomain
    whose path starts with the rule's path. The longest match takes precedence, with ties going to
    the longer host. A rule listed as both allow and block is treated as block. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. A null rule
    path is treated as empty; rules without a host or a recognised verdict are ignored. URLs may be
    any length, duplicate rows are evaluated independently, and either table may be empty.
    ``pages`` is scanned twice and must return the same URLs both times.
    """
    rules = _prepare_rules(rules)
    parsed_urls = wrap_rows(pages, host=url_host("url"), path=url_path("url"))
    candidates = _candidate_keys(rules)
    lookup_keys = parsed_urls.select(
        F.explode(candidates).alias("key"), F.lit(False).alias("member")
    )
    rule_filter = BloomCascade.build(
        lookup_keys.union(rules.select("key", F.lit(True)))
    )
    block_filter = BloomCascade.build(
        rules.select("key", (F.col("verdict") == BLOCK).alias("member"))
    )

    def get_verdict(rule: Column) -> Column:
        return (
            F.when(rule.isNull(), default)
            .when(block_filter.contains(rule), BLOCK)
            .otherwise(ALLOW)
        )

    matching_keys = F.filter(candidates, lambda key: rule_filter.contains(key))
    result_df = parsed_urls.withColumn("rule", _longest_match(matching_keys))
    output_cols = {name: F.col(name) for name in ("host", "path", "rule")}
    return unwrap_rows(
        result_df, **output_cols, verdict=bind(output_cols["rule"], get_verdict)
    )
