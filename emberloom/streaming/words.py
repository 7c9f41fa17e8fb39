"""Streaming word count statistics over incoming text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberloom.operators.words import (
    count_words,
    normalize_words,
    split_words,
    top_words,
)
from emberloom.sources.runs import Run, RunLog
from emberloom.sources.tables import create_small_df
from emberloom.streaming.queries import (
    FILES_PER_BATCH,
    read_line_stream,
    publish_batches,
)

BATCHES_PER_SNAPSHOT = 32

_COUNT_SCHEMA = "word string, n bigint"
_TOP_WORDS_SCHEMA = "place int, word string, n bigint"
_REPORT_SCHEMA = "batch_id bigint, report string"
_SUMMARY_SCHEMA = "word string, estimate bigint"


def _read_word_stream(
    spark: SparkSession, inbox: str, files_per_batch: int, normalize: bool
) -> DataFrame:
    words_df = split_words(
        read_line_stream(spark, inbox, files_per_batch), "line"
    ).select("word")
    return normalize_words(words_df) if normalize else words_df


def _read_snapshot_and_deltas(run_log: RunLog) -> DataFrame:
    """Return the union of the latest full count snapshot and the deltas published after it."""
    latest_run = run_log.latest()
    snapshot_id = latest_run and latest_run.figures.get("snapshot")
    if snapshot_id is None:
        return run_log.read_all("counts", _COUNT_SCHEMA)
    deltas_df = run_log.read_all("counts", _COUNT_SCHEMA, first=snapshot_id + 1)
    return (
        run_log.finished(snapshot_id)
        .read_table("snapshot", _COUNT_SCHEMA)
        .union(deltas_df)
    )


def _get_latest_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("word").agg(F.max("n").alias("n"))


def count_stream_words(
    spark: SparkSession,
    inbox: str,
    state: str,
    output: str,
    normalize: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain cumulative word counts and publish the updated counts after each batch.

    With ``normalize``, words are lowercased and stop words are removed. A full snapshot is also
    written periodically so that read time does not grow with the number of batches.
    """
    run_log = RunLog(spark, output)

    def publish_batch(
        updates_df: DataFrame, run: Run, previous_run: Run | None
    ) -> None:
        updates_df = run.write_table("counts", updates_df)
        run.figures["snapshot"] = previous_run and previous_run.figures.get("snapshot")
        if (run.number + 1) % BATCHES_PER_SNAPSHOT == 0:
            run.write_table(
                "snapshot",
                _get_latest_counts(
                    updates_df.union(_read_snapshot_and_deltas(run_log))
                ),
            )
            run.figures["snapshot"] = run.number

    counts_df = count_words(_read_word_stream(spark, inbox, files_per_batch, normalize))
    return publish_batches(counts_df, state, output, interval, publish_batch)


def read_current_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest published count for each word as ``(word, n)`` rows."""
    return _get_latest_counts(_read_snapshot_and_deltas(RunLog(spark, output)))


def _publish_top_words(
    updates_df: DataFrame, run: Run, previous_run: Run | None, n: int
) -> DataFrame:
    """Merge the updated counts into the previous top ``n`` words and publish the result.

    Counts only increase, so every top word was either already in the top ``n`` or just updated.
    The cost therefore depends on the words in the batch, not on the total vocabulary size.
    """
    top = top_words(updates_df, n)
    if previous_run:
        candidates_df = top.union(
            previous_run.read_table("top_words", _TOP_WORDS_SCHEMA)
        ).coalesce(1)
        top = top_words(candidates_df.groupBy("word").agg(F.max("n").alias("n")), n)
    return run.write_table("top_words", top)


def track_top_words(
    spark: SparkSession,
    inbox: str,
    state: str,
    output: str,
    n: int = 10,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the ``n`` most frequent normalized words of the whole stream after each batch."""

    def publish_batch(
        updates_df: DataFrame, run: Run, previous_run: Run | None
    ) -> None:
        _publish_top_words(updates_df, run, previous_run, n)

    counts_df = count_words(
        _read_word_stream(spark, inbox, files_per_batch, normalize=True)
    )
    return publish_batches(counts_df, state, output, interval, publish_batch)


def read_current_top_words(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest published top words as ``(place, word, n)`` rows."""
    return RunLog(spark, output).read_latest("top_words", _TOP_WORDS_SCHEMA)


def format_report(top: DataFrame) -> DataFrame:
    """Format the top words as a single ``(report)`` row, or no rows if the input is empty.

    Example: ``top-words = [ (pear , 12) , (fig , 7) ]``.
    """
    entry = F.struct("place", F.format_string("(%s , %d)", "word", "n").alias("text"))
    entries_df = top.agg(F.sort_array(F.collect_list(entry))["text"].alias("entries"))
    report = F.format_string("top-words = [ %s ]", F.array_join("entries", " , "))
    return entries_df.filter(F.size("entries") > 0).select(report.alias("report"))


def report_top_words(
    spark: SparkSession,
    inbox: str,
    state: str,
    output: str,
    n: int = 10,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Log a numbered one-line report of the top ``n`` words, at most once every ``interval``."""

    def publish_batch(
        updates_df: DataFrame, run: Run, previous_run: Run | None
    ) -> None:
        report_df = format_report(_publish_top_words(updates_df, run, previous_run, n))
        batch_id = F.lit(run.number).cast("bigint").alias("batch_id")
        run.write_table("report", report_df.select(batch_id, "report"))

    counts_df = count_words(
        _read_word_stream(spark, inbox, files_per_batch, normalize=True)
    )
    return publish_batches(counts_df, state, output, interval, publish_batch)


def read_report_log(spark: SparkSession, output: str) -> DataFrame:
    """Return all published reports as ``(batch_id, report)`` rows."""
    return RunLog(spark, output).read_all("report", _REPORT_SCHEMA)


def read_current_report(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest published ``report``."""
    return RunLog(spark, output).read_latest("report", _REPORT_SCHEMA).select("report")


def _prune_summary(counts_df: DataFrame, counters: int) -> DataFrame:
    """Subtract the count at rank ``counters + 1``, if any, and keep the positive results."""
    cutoff = F.max(F.when(F.col("place") > counters, F.col("n")).otherwise(0))
    top_counts_df = top_words(counts_df, counters + 1).agg(
        F.collect_list(F.struct("word", "n")).alias("counts"), cutoff.alias("cut")
    )
    pruned_df = top_counts_df.select(F.inline("counts"), "cut").filter("n > cut")
    return pruned_df.selectExpr("word", "n - cut AS estimate")


def track_frequent_words(
    spark: SparkSession,
    inbox: str,
    state: str,
    output: str,
    counters: int = 2000,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Estimate the counts of frequent normalized words with a fixed number of counters.

    The state is a mergeable Misra-Gries summary (Agarwal et al., 2012). It never overestimates,
    and after T words it underestimates by less than T / ``counters``, regardless of arrival order.
    """

    def publish_batch(batch_df: DataFrame, run: Run, previous_run: Run | None) -> None:
        counts_df = batch_counts_df = count_words(batch_df).persist()
        try:
            total = batch_counts_df.agg(F.sum("n")).first()[0] or 0
            if previous_run:
                total += previous_run.figures["total"]
                combined_df = batch_counts_df.union(
                    previous_run.read_table("summary", _SUMMARY_SCHEMA)
                )
                counts_df = combined_df.groupBy("word").agg(F.sum("n").alias("n"))
            run.write_table("summary", _prune_summary(counts_df, counters))
        finally:
            batch_counts_df.unpersist()
        run.report(total=total, counters=counters)

    words_df = _read_word_stream(spark, inbox, files_per_batch, normalize=True)
    return publish_batches(words_df, state, output, interval, publish_batch)


def read_current_frequent_words(spark: SparkSession, output: str) -> DataFrame:
    """Return the current heavy hitters as ``(word, estimate, total)`` rows.

    Includes every word with a relative frequency of at least 2 / ``counters``, and no word with
    a relative frequency below 1 / ``counters``.
    """
    latest_run = RunLog(spark, output).latest()
    if latest_run is None:
        return create_small_df(spark, f"{_SUMMARY_SCHEMA}, total bigint")
    total = F.lit(latest_run.figures["total"]).cast("bigint")
    summary_df = latest_run.read_table("summary", _SUMMARY_SCHEMA).withColumn(
        "total", total
    )
    return summary_df.filter(
        F.col("estimate") * latest_run.figures["counters"] >= total
    )
