"""Tokenization, word counts and key-value export for ``documents`` and ``text_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.functions.text import DOCUMENT_DELIMITERS
from emberloom.operators.batches import repartition_for_parallelism
from emberloom.operators.words import split_words, tokenize, top_words, word_count
from emberloom.plans.inputs import load_side_input
from emberloom.sources.runs import start_run
from emberloom.sources.tables import load_table
from emberloom.sources.text import parse_key_values, read_key_values, write_key_values

DOCUMENT_TOKENS_SQL = r"""
    SELECT doc_id, (generate_subscripts(words, 1) - 1)::INTEGER AS pos, unnest(words) AS word
    FROM (
        SELECT doc_id, regexp_extract_all(text, '[^ \t\r\n,;.?!:@\[\](){}_*/|-]+') AS words
        FROM documents
    )
"""


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into ``(doc_id, pos, word)`` rows without normalizing the text."""
    return tokenize(
        repartition_for_parallelism(load_table(spark, data_dir, "documents")), "text"
    )


DOCUMENT_WORD_REPORT_SQL = f"""
    SELECT (row_number() OVER (ORDER BY n DESC, word DESC))::INTEGER AS place, word, n
    FROM (SELECT lower(word) AS word, count(*) AS n FROM ({DOCUMENT_TOKENS_SQL}) GROUP BY 1)
    WHERE word NOT IN (SELECT line FROM side_lists WHERE list_name = 'stop_words')
    ORDER BY place LIMIT 100
"""


def document_word_report(
    spark: SparkSession, data_dir: str, output: str | None = None, n: int = 100
) -> DataFrame:
    """Write the documents' ``n`` most frequent words, excluding stop words, to one sorted file."""
    documents = repartition_for_parallelism(
        load_table(spark, data_dir, "documents").select("text")
    )
    stop_words = load_side_input(spark, data_dir, "stop_words")
    counts = word_count(documents, "text", DOCUMENT_DELIMITERS, stop_words)
    with start_run(spark, output) as run:
        return run.write_ranking("top_words", top_words(counts, n), "word", "n")


FEED_WORDS_SQL = r"""
    SELECT line_id, (generate_subscripts(words, 1) - 1)::INTEGER AS pos, unnest(words) AS word
    FROM (
        SELECT line_id,
            regexp_extract_all(line, '(?:[^[:space:][:digit:][:punct:]]|[|-])+') AS words
        FROM text_lines WHERE corpus = 'feed'
    )
"""


def feed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the archived feed into ``(line_id, pos, word)`` as the streaming word count does."""
    lines = load_table(spark, data_dir, "text_lines").filter(F.col("corpus") == "feed")
    return split_words(lines.drop("corpus"), "line")


KEY_VALUE_COUNTS_SQL = r"""
    SELECT
        split_part(line, chr(9), 1) AS record_key,
        regexp_extract(line, '(?s)\t(.*)', 1) AS record_value,
        count(*) AS n
    FROM text_lines WHERE line IS NOT NULL GROUP BY ALL
"""


def key_value_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all lines as ``key<TAB>value`` files, read them back, and count each distinct pair."""
    with start_run(spark, output) as run:
        records = parse_key_values(load_table(spark, data_dir, "text_lines"))
        write_key_values(records, run.path("records"))
    exported = read_key_values(spark, run.path("records"))
    return exported.groupBy("record_key", "record_value").agg(F.count("*").alias("n"))
