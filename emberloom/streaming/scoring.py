"""Streaming inference on email messages and machine readings using saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberloom.jobs.arguments import Table
from emberloom.jobs.mail import SPAM_MODEL
from emberloom.operators.anomaly import find_anomalies
from emberloom.operators.term_models import classify_texts, load_term_model
from emberloom.operators.terms import Vocabulary
from emberloom.sources.runs import Run, RunLog
from emberloom.sources.text import read_dictionary
from emberloom.streaming.queries import (
    FILES_PER_BATCH,
    append_to_table,
    read_table_stream,
    publish_batches,
)

_PREDICTION_SCHEMA = "message_id bigint, margin double, prediction int"
_ALERT_SCHEMA = "point_id bigint, dataset string, log_density double"


def score_mail_stream(
    spark: SparkSession,
    inbox: str,
    vocabulary: str,
    parameters: Table,
    state: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Write a spam prediction for each message in incoming Parquet files, exactly once."""
    terms = Vocabulary(read_dictionary(spark, vocabulary))
    theta = load_term_model(parameters, SPAM_MODEL, terms)

    def score_batch(messages: DataFrame, run: Run, _: Run | None) -> None:
        run.write_table("verdicts", classify_texts(messages, "body", terms, theta))

    stream = read_table_stream(spark, inbox, "mail_messages", files_per_batch)
    return publish_batches(
        stream.select("message_id", "body"), state, output, interval, score_batch
    )


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read ``(message_id, margin, prediction)`` rows for all messages scored so far."""
    return RunLog(spark, output).read_all("verdicts", _PREDICTION_SCHEMA)


def alert_on_readings(
    spark: SparkSession,
    inbox: str,
    detectors: Table,
    state: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert to a table for each anomalous reading in the stream."""
    anomalies = find_anomalies(
        read_table_stream(spark, inbox, "sample_points", files_per_batch), detectors
    )
    alerts = anomalies.select("point_id", "dataset", "log_density")
    return append_to_table(alerts, state, table, interval)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Read ``(point_id, dataset, log_density)`` rows for all alerts written so far."""
    return spark.read.schema(_ALERT_SCHEMA).parquet(table)
