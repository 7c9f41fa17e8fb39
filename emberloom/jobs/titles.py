"""Word count jobs for a directory of page titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.operators.words import (
    distinct_characters,
    top_word_stats,
    top_words,
    word_count,
)
from emberloom.sources.runs import start_run
from emberloom.sources.text import read_lines

_STATISTIC_LABELS = {
    "mean": "Mean",
    "total": "Sum",
    "minimum": "Min",
    "maximum": "Max",
    "variance": "Var",
}


def _count_words(
    spark: SparkSession, titles: str, stop_words: str, delimiters: str
) -> DataFrame:
    separators = distinct_characters(read_lines(spark, delimiters))
    return word_count(
        read_lines(spark, titles), "line", separators, read_lines(spark, stop_words)
    )


def count_title_words(
    spark: SparkSession, titles: str, stop_words: str, delimiters: str, output: str
) -> DataFrame:
    """Count the words in all titles, excluding stop words, and write ``word<TAB>count`` lines.

    ``stop_words`` is a file with one word per line. Every character in the ``delimiters`` file
    is treated as a word separator.
    """
    with start_run(spark, output) as run:
        counts_df = run.write_table(
            "counts", _count_words(spark, titles, stop_words, delimiters)
        )
        run.write_lines("counts_text", counts_df, "word", "n")
    return counts_df


def list_top_title_words(
    spark: SparkSession,
    titles: str,
    stop_words: str,
    delimiters: str,
    output: str,
    n: int = 10,
) -> DataFrame:
    """Write the ``n`` most frequent title words as ``word<TAB>count`` lines."""
    with start_run(spark, output) as run:
        top_words_df = top_words(_count_words(spark, titles, stop_words, delimiters), n)
        return run.write_ranking("top_words", top_words_df, "word", "n")


def describe_top_title_words(
    spark: SparkSession,
    titles: str,
    stop_words: str,
    delimiters: str,
    output: str,
    n: int = 10,
) -> DataFrame:
    """Write the mean, sum, min, max and variance of the top ``n`` word counts as labelled ints."""
    with start_run(spark, output) as run:
        counts_df = _count_words(spark, titles, stop_words, delimiters)
        stats_df = run.write_table("statistics", top_word_stats(counts_df, n))
        labelled_df = stats_df.select(
            *(
                F.col(name).cast("string").alias(label)
                for name, label in _STATISTIC_LABELS.items()
            )
        )
        unpivoted_df = labelled_df.unpivot([], labelled_df.columns, "label", "value")
        run.write_lines("statistics_text", unpivoted_df, "label", "value")
    return stats_df
