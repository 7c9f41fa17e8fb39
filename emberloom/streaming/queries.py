"""Sources, triggers and exactly-once sinks shared by all streaming jobs.

Every job takes a ``state`` checkpoint directory and resumes from it on restart. Each micro-batch
reads at most ``files_per_batch`` new files. With a trigger ``interval`` such as ``"10 seconds"``
the query keeps polling for files; without one it processes the available files and stops.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from emberloom.sources.runs import Run, RunLog
from emberloom.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000

# Running counts grow with the vocabulary, so keep state on disk and checkpoint only the changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_line_stream(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream text files from a directory into a ``line`` column, one row per line."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .text(path)
        .toDF("line")
    )


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of a warehouse table."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default unset state store options while a query copies the session config."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_state_store_defaults(spark):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def append_to_table(
    stream: DataFrame, checkpoint_dir: str, table_path: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table; the sink's commit log ensures exactly-once output."""
    writer = stream.writeStream.format("parquet").option("path", table_path)
    return _start(stream.sparkSession, writer, checkpoint_dir, interval)


def for_each_batch(
    stream: DataFrame,
    checkpoint_dir: str,
    interval: str | None,
    process_batch: Callable[[DataFrame, int, str], None],
) -> StreamingQuery:
    """Call ``process_batch(batch_df, batch_id, query_id)`` with each micro-batch's updated rows.

    The last batch may be replayed after a restart.
    """
    spark_context = stream.sparkSession.sparkContext

    def process_with_query_id(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            batch_df, batch_id, spark_context.getLocalProperty("sql.streaming.queryId")
        )

    writer = stream.writeStream.outputMode("update").foreachBatch(process_with_query_id)
    return _start(stream.sparkSession, writer, checkpoint_dir, interval)


def publish_batches(
    stream: DataFrame,
    checkpoint_dir: str,
    output: str,
    interval: str | None,
    write_batch: Callable[[DataFrame, Run, Run | None], None],
) -> StreamingQuery:
    """Commit each micro-batch to ``output`` exactly once, as a run numbered by its batch ID.

    ``write_batch`` receives the batch's updated rows, its run and the previous batch's run.
    """
    run_log = RunLog(stream.sparkSession, output)

    def commit_batch(batch_df: DataFrame, batch_id: int, query_id: str) -> None:
        committed_run = run_log.finished(batch_id)
        previous_run = run_log.finished(batch_id - 1)
        known_run = committed_run or previous_run
        if (batch_id or known_run) and not (
            known_run and known_run.figures.get("stream") == query_id
        ):
            raise ValueError(
                f"The state in {checkpoint_dir} and the runs in {output} do not belong together."
            )
        if committed_run:
            # A replayed batch must still be computed, or Spark cannot commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with run_log.start(batch_id) as run:
            run.figures["stream"] = query_id
            write_batch(batch_df, run, previous_run)

    return for_each_batch(stream, checkpoint_dir, interval, commit_batch)
