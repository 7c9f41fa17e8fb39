"""Jobs for ingesting message files and for training and applying a spam filter.

Messages have the schema ``(message_id, split, is_spam, body)``. A vocabulary is a file of
``id<TAB>stem`` lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.jobs.arguments import Table
from emberloom.operators.batches import repartition_for_parallelism
from emberloom.operators.metrics import accuracy
from emberloom.operators.term_models import (
    classify_texts,
    load_term_model,
    term_svm_fit,
    term_svm_predict,
)
from emberloom.operators.terms import Vocabulary, top_terms
from emberloom.sources.parameters import create_parameter_table, read_parameters
from emberloom.sources.runs import start_run
from emberloom.sources.text import read_dictionary, read_documents

SPAM_MODEL = "spam"


def load_mail_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load a directory of ``<message id>.txt`` files into a table, one row per file."""
    message_id = F.regexp_extract("file_name", r"\A(-?[0-9]+)\.txt\z", 1).try_cast(
        "bigint"
    )
    messages = read_documents(spark, folder).select(
        message_id.alias("message_id"),
        "file_name",
        F.col("text").alias("body"),
        "n_bytes",
    )
    with start_run(spark, output) as run:
        # Each task reads only a few dozen small files, so rebalance to avoid small output files.
        return run.write_table("messages", messages.hint("rebalance"))


def encode_messages(messages: Table, vocabulary: str, output: str | None) -> DataFrame:
    """Write the sequence of term IDs and the set of distinct term IDs for each message."""
    spark = messages.sparkSession
    vocab = Vocabulary(read_dictionary(spark, vocabulary))
    with start_run(spark, output) as run:
        encoded_df = vocab.encode(
            repartition_for_parallelism(messages.select("message_id", "body")), "body"
        )
        return run.write_table("features", encoded_df)


def training_messages(messages: DataFrame) -> DataFrame:
    """Return the labelled messages in the ``train`` split, with the label renamed to ``target``."""
    is_training_example = (F.col("split") == "train") & F.col("is_spam").isin(0, 1)
    return messages.filter(is_training_example).withColumnRenamed("is_spam", "target")


def train_spam_filter(
    messages: Table, vocabulary: str, output: str | None, c: float = 0.1
) -> DataFrame:
    """Train a linear SVM on binary term features and classify all messages.

    Writes the model and predictions, and reports accuracy and the terms most indicative of spam.
    """
    spark = messages.sparkSession
    vocab = Vocabulary(read_dictionary(spark, vocabulary))
    with start_run(spark, output) as run:
        texts_df = repartition_for_parallelism(
            messages.select("message_id", "split", "is_spam", "body")
        )
        encoded_df = run.write_table(
            "features", vocab.encode(texts_df, "body").drop("term_sequence")
        )
        theta = term_svm_fit(training_messages(encoded_df), vocab.size, c)
        run.write_table("model", create_parameter_table(spark, {SPAM_MODEL: theta}))
        features_df = encoded_df.withColumn("term_count", F.size("term_ids"))
        predictions_df = run.write_table(
            "verdicts", term_svm_predict(features_df, theta)
        )
        eval_df = predictions_df.filter(
            F.col("split").isin("train", "test") & F.col("is_spam").isin(0, 1)
        )
        for row in accuracy(eval_df, "is_spam", ["split"]).collect():
            run.report(**{f"{row.split}_accuracy_pct": row.accuracy_pct})
        run.report(
            spam_terms=dict(top_terms(vocab, theta).select("stem", "weight").collect())
        )
    return predictions_df.select("message_id", "term_count", "margin", "prediction")


def classify_mail_folder(
    spark: SparkSession, folder: str, vocabulary: str, model: str, output: str | None
) -> DataFrame:
    """Write ``(file_name, margin, prediction)`` for each message file using a saved spam model."""
    vocab = Vocabulary(read_dictionary(spark, vocabulary))
    theta = load_term_model(read_parameters(spark, model), SPAM_MODEL, vocab)
    documents_df = read_documents(spark, folder).select("file_name", "text")
    with start_run(spark, output) as run:
        predictions_df = classify_texts(
            documents_df.hint("rebalance"), "text", vocab, theta
        )
        return run.write_table("verdicts", predictions_df)
