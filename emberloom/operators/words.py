"""Tokenizing, counting and ranking words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberloom.functions.text import (
    STOP_WORDS,
    DOCUMENT_DELIMITERS,
    tokenize_prose,
    tokens,
)
from emberloom.operators.ordering import top_rows


def distinct_characters(lines: DataFrame) -> str:
    """Collect the sorted distinct characters in ``line``. The result size is bounded by Unicode."""
    characters = lines.select(
        F.explode(F.regexp_extract_all("line", F.lit("(?s)."), 0)).alias("c")
    )
    return "".join(sorted(characters.agg(F.collect_set("c")).first()[0]))


def tokenize(
    docs: DataFrame, text: str, delimiters: str = DOCUMENT_DELIMITERS
) -> DataFrame:
    """Explode the ``text`` column into one ``(pos, word)`` row per token; ``pos`` starts at 0."""
    return docs.select(
        "*", F.posexplode(tokens(text, delimiters)).alias("pos", "word")
    ).drop(text)


def split_words(docs: DataFrame, text: str, keep_empty: bool = False) -> DataFrame:
    """Tokenize prose like :func:`tokenize`, treating digits and most punctuation as delimiters."""
    words = tokenize_prose(F.col(text), keep_empty)
    return docs.select("*", F.posexplode(words).alias("pos", "word")).drop(text)


def normalize_words(
    words: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Lowercase ``word`` and filter out a short list of stop words."""
    return words.withColumn("word", F.lower("word")).filter(
        ~F.col("word").isin(list(stop_words))
    )


def count_words(words: DataFrame) -> DataFrame:
    """Return word counts as ``(word, n)``. Partial aggregation avoids skew from frequent words."""
    return words.groupBy("word").agg(F.count("*").alias("n"))


def word_count(
    docs: DataFrame, text: str, delimiters: str, stop_words: DataFrame
) -> DataFrame:
    """Count the lowercased tokens of ``text``, excluding those in ``stop_words.line``.

    The anti-join runs after aggregation, on one row per word, so the stop list can be any size.
    """
    words = tokenize(docs.select(text), text, delimiters).select(
        F.lower("word").alias("word")
    )
    excluded_words = stop_words.select(F.col("line").alias("word"))
    return count_words(words).join(excluded_words, "word", "left_anti")


def top_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the most frequent words as ``(place, word, n)``, breaking ties by descending word."""
    return top_rows(counts.select("word", "n"), n, F.desc("n"), F.desc("word"))


def top_word_stats(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return one ``(mean, total, minimum, maximum, variance)`` row for the top ``n`` word counts.

    Mean and variance are rounded down and divide by ``n`` even with fewer words. The variance uses
    the rounded mean and is a decimal because squared counts can overflow 64-bit integers.
    """
    count = F.col("n").cast("decimal(18, 0)")
    stats = top_words(counts, n).agg(
        F.count("*").alias("words"),
        F.sum("n").alias("total"),
        F.min("n").alias("minimum"),
        F.max("n").alias("maximum"),
        F.sum(count * count).alias("squares"),
    )
    stats = stats.fillna(0).withColumn("mean", F.expr(f"total div {int(n)}"))
    mean = F.col("mean").cast("decimal(18, 0)")
    sum_sq_deviations = (
        F.col("squares") - mean * F.col("total") * 2 + mean * mean * F.col("words")
    )
    variance = ((sum_sq_deviations - sum_sq_deviations % n) / n).cast("decimal(38, 0)")
    return stats.select(
        "mean", "total", "minimum", "maximum", variance.alias("variance")
    )
