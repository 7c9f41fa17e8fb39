"""Build training sequences: language filtering, line and near-duplicate removal, and packing.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py WAREHOUSE OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the warehouse directory. Every stage
but the last preserves its input columns, including any extra ones. Long texts are never truncated,
and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.llm.frames import ROW, unwrap_rows, wrap_rows
from emberloom.llm.language import identify_languages
from emberloom.llm.letter_model import fit_trigram_model
from emberloom.llm.line_chunks import remove_repeated_chunks
from emberloom.llm.packing import pack_documents
from emberloom.llm.queries import SEQUENCE_TOKENS, packing_tokenizer, read_table
from emberloom.llm.simhash import drop_simhash_duplicates
from emberloom.operators.batches import repartition_for_parallelism
from emberloom.session import create_session, make_unique_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that confidently match a language in the warehouse's labelled documents.

    Drops texts that are null, empty, ambiguous, in an unknown script or without letters. The input
    ``lang`` column is not used for detection; it may be null, as may the id and source. Duplicate
    rows are either all kept or all dropped.
    """
    model = fit_trigram_model(
        repartition_for_parallelism(read_table(spark, sf_dir, "documents"))
    )
    rows = wrap_rows(repartition_for_parallelism(docs), text=F.col("text"))
    identified = identify_languages(
        rows, model, host=F.col(f"{ROW}.source"), keep_text=False
    )
    return unwrap_rows(identified.filter("accepted"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed where lines were removed. All other rows are unchanged, including
    those with null text. Duplicate rows get identical results.
    """
    rows = wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    has_removed_lines = F.col("removed_lines") > 0
    deduplicated = remove_repeated_chunks(rows).filter(
        ~has_removed_lines | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(has_removed_lines, F.length("text")).otherwise(
        F.col(f"{ROW}.n_chars")
    )
    return unwrap_rows(deduplicated, text=F.col("text"), n_chars=n_chars)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Duplicate rows share a cluster, and all null and blank texts form a single cluster.
    """
    return drop_simhash_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents with :func:`pack_documents` and return their segments with token ids."""
    return pack_documents(
        repartition_for_parallelism(docs), packing_tokenizer(), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        stage_path = make_unique_path(spark, name)
        result.write.parquet(stage_path)
        docs = spark.read.schema(result.schema).parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("warehouse", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    arguments = parser.parse_args()
    run(create_session("corpus pipeline"), arguments.warehouse).write.parquet(
        arguments.output
    )
