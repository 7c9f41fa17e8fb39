"""Queries that apply the corpus operators to warehouse tables, called as ``query(spark, data_dir)``.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``pages (page_id, url, html)``
and ``embeddings (vec_id, embedding, label)``. Each ``*_SQL`` constant is a DuckDB reference
implementation of the query below it; tests check that their results match.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.llm.byte_bpe import ByteVocabulary, round_trip
from emberloom.llm.embedding_duplicates import find_embedding_duplicates
from emberloom.llm.extraction import extract_main_text
from emberloom.llm.language import declared_language, identify_languages
from emberloom.llm.letter_model import fit_trigram_model
from emberloom.llm.likelihood import score_documents, train_masked_model
from emberloom.llm.line_chunks import remove_repeated_chunks
from emberloom.llm.neighbours import nearest_neighbours
from emberloom.llm.packing import pack_documents
from emberloom.llm.simhash import find_simhash_duplicates
from emberloom.llm.urls import apply_url_rules, url_host
from emberloom.llm.word_tokens import WordTokenizer
from emberloom.operators.batches import repartition_for_parallelism

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``data_dir/name.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def packing_tokenizer(tokenizer_dir: str | None = None) -> WordTokenizer:
    """Return the packing tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return WordTokenizer(
        _tokenizer_file("word_bpe_49k.json", tokenizer_dir), END_OF_DOCUMENT
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(
        repartition_for_parallelism(read_table(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence."""
    deduplicated_df = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select("doc_id", "text", "removed_chunks", "removed_lines")


_CRAWL_RULES = """
    SELECT * FROM (VALUES
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block')
    ) AS rules (host, path, verdict)
"""

URL_VERDICTS_SQL = f"""
    WITH addresses AS (
        SELECT
            page_id,
            translate(
                regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ) AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
    FROM addresses a LEFT JOIN LATERAL (
        SELECT r.host || r.path AS rule, r.verdict FROM ({_CRAWL_RULES}) r
        WHERE ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
        ORDER BY length(rule) DESC LIMIT 1
    ) ON true
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl rules to each page. Pages that match no rule are allowed."""
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.sql(_CRAWL_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document. Each row has a ``page_id`` or a ``doc_id``.

    A character trigram model is trained on the labelled documents. Pages are classified by main
    text, declared language and host. Documents have no markup and use their source as the host.
    """
    docs = repartition_for_parallelism(read_table(spark, data_dir, "documents"))
    pages = extract_main_text(
        repartition_for_parallelism(read_table(spark, data_dir, "pages"))
    )
    host = url_host("url").alias("host")
    declared = declared_language("html").alias("declared")
    pages = pages.select("page_id", "text", host, declared)
    texts = docs.select("doc_id", "text", F.col("source").alias("host"))
    texts = texts.unionByName(pages, allowMissingColumns=True)
    predictions_df = identify_languages(
        texts,
        fit_trigram_model(docs),
        F.col("host"),
        F.col("declared"),
        keep_text=False,
    )
    return predictions_df.select(
        "doc_id", "page_id", "host", "declared", "language", "confidence", "accepted"
    )


EMBEDDING_CLASSES_SQL = """
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS n, vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    ), usable AS MATERIALIZED (
        FROM numbered
        WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
            AND len(list_filter(v, lambda x: x != 0)) > 0
    ), links AS MATERIALIZED (
        SELECT a.n, b.n AS other FROM usable a JOIN usable b ON a.label = b.label AND a.n != b.n
        WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
    ), reached (n, id) AS (
        SELECT n, vec_id FROM numbered
        UNION
        SELECT links.other, id FROM reached JOIN links USING (n)
    )
    SELECT
        vec_id,
        (SELECT count(*) FROM links WHERE links.n = numbered.n) AS n_links,
        component_id,
        coalesce(vec_id = component_id, false) AS kept
    FROM numbered JOIN (SELECT n, min(id) AS component_id FROM reached GROUP BY n) USING (n)
"""


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings by linking pairs with the same label and cosine similarity >= 0.98."""
    clusters_df = find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )
    return clusters_df.select("vec_id", "n_links", "component_id", "kept")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a model trained on the whole corpus."""
    docs = repartition_for_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return score_documents(docs, train_masked_model(docs)).drop("text")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for embeddings with an ID divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute checksums of each document's byte-level BPE token IDs and their decoded bytes."""
    vocabulary = ByteVocabulary.read(
        _tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    docs = repartition_for_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return round_trip(docs, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and cluster (Hamming distance <= 2)."""
    docs = repartition_for_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return find_simhash_duplicates(docs, shingle_words=3, max_distance=2)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position and checksum of each document segment in the training sequences."""
    docs = repartition_for_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    segments = pack_documents(docs, packing_tokenizer(tokenizer_dir), SEQUENCE_TOKENS)
    return segments.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
