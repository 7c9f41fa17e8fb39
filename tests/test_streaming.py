"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

import random
import time
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from emberloom.operators.anomaly import find_anomalies
from emberloom.operators.cells import latest_cells
from emberloom.plans.inputs import load_weights
from emberloom.plans.mail import spam_scoring
from emberloom.plans.readings import anomaly_detectors
from emberloom.sources.cell_table import CellTable
from emberloom.sources.runs import RunLog
from emberloom.sources.tables import load_table
from emberloom.streaming import lines, scoring, words
from emberloom.streaming.puts import upsert_cell_stream
from tests.support import get_latest_run, rows, write_file
from tests.warehouse import STEMS

FEED = [
    ["The fig, the PEAR;", "", "pear"],
    ["kiwi fig 2 fig"],
    ["Kiwi kiwi kiwi", "", "plum"],
]


class StreamHarness:
    """Test harness that feeds input to a streaming job one file at a time."""

    def __init__(self, root: Path):
        self.inbox, self.state, self.output = (
            str(root / name) for name in ("in", "state", "out")
        )
        Path(self.inbox).mkdir()

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between publish and commit."""
        commits_dir = Path(self.state, "commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in f"{last_batch_id}", f".{last_batch_id}.crc":
            (commits_dir / name).unlink(missing_ok=True)

    def run(self, start_query, write_part, parts):
        """Process all but the last part, simulate a crash, then write the last part and restart."""
        for index, part in enumerate(parts):
            if index == len(parts) - 1:
                start_query().awaitTermination()
                self.forget_last_commit()
            write_part(Path(self.inbox, str(index)), part)
            time.sleep(0.02)
        start_query().awaitTermination()

    def run_text(self, spark, job, files=FEED, **options):
        def start_query():
            return job(
                spark, self.inbox, self.state, self.output, files_per_batch=1, **options
            )

        self.run(start_query, lambda path, part: write_file(path, *part), files)

    def run_table(self, start_query, data_dir, table_name):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        parts = [table.take(list(range(offset, len(table), 3))) for offset in range(3)]
        self.run(start_query, lambda path, part: pq.write_table(part, path), parts)


@pytest.fixture
def stream(tmp_path):
    return StreamHarness(tmp_path)


def test_lines_are_stored_exactly_once(spark, stream):
    stream.run_text(spark, lines.ingest_lines)
    expected = Counter(line for file in FEED for line in file)
    assert rows(lines.read_line_counts(spark, stream.output)) == sorted(
        expected.items()
    )


def test_running_stream_ingests_new_files(spark, stream):
    query = lines.ingest_lines(
        spark, stream.inbox, stream.state, stream.output, interval="0.1 seconds"
    )
    try:
        query.processAllAvailable()
        write_file(Path(stream.inbox, "late.txt"), "late")
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(lines.read_line_counts(spark, stream.output)) == [("late", 1)]


def test_running_counts_preserve_case_and_publish_only_changes(spark, stream):
    stream.run_text(spark, words.count_stream_words)
    expected = Counter("The fig the PEAR pear kiwi fig fig Kiwi kiwi kiwi plum".split())
    assert rows(words.read_current_counts(spark, stream.output)) == sorted(
        expected.items()
    )
    changed_df = get_latest_run(spark, stream.output).read_table("counts")
    assert rows(changed_df) == [("Kiwi", 1), ("kiwi", 3), ("plum", 1)]


def test_normalized_counts(spark, stream):
    stream.run_text(spark, words.count_stream_words, normalize=True)
    expected = [("fig", 3), ("kiwi", 4), ("pear", 2), ("plum", 1)]
    assert rows(words.read_current_counts(spark, stream.output)) == expected
    assert any(Path(stream.state).rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_top_words_retain_words_absent_from_latest_batch(spark, stream):
    stream.run_text(spark, words.track_top_words, n=2)
    assert rows(words.read_current_top_words(spark, stream.output)) == [
        (1, "kiwi", 4),
        (2, "fig", 3),
    ]


def test_every_batch_is_reported_once(spark, stream):
    stream.run_text(spark, words.report_top_words, files=[["the 1"], *FEED], n=2)
    assert rows(words.read_report_log(spark, stream.output)) == [
        (1, "top-words = [ (pear , 2) , (fig , 1) ]"),
        (2, "top-words = [ (fig , 3) , (pear , 2) ]"),
        (3, "top-words = [ (kiwi , 4) , (fig , 3) ]"),
    ]
    assert rows(words.read_current_report(spark, stream.output)) == [
        ("top-words = [ (kiwi , 4) , (fig , 3) ]",)
    ]


def test_frequent_word_estimates_are_within_error_bounds(spark, stream):
    rng = random.Random(0)
    vocabulary = [
        f"w{first}{second}" for first in "bcdfghjklm" for second in "bcdfghjklm"
    ]
    weights = [1 / rank for rank in range(1, 101)]
    files = [rng.choices(vocabulary, weights, k=400) for _ in range(2)]
    files += [rng.choices(vocabulary[::-1], weights, k=800)]
    stream.run_text(spark, words.track_frequent_words, files, counters=30)
    counts = Counter(sum(files, []))
    actual = rows(words.read_current_frequent_words(spark, stream.output))
    assert get_latest_run(spark, stream.output).rows["summary"] <= 30
    assert {word for word, n in counts.items() if n >= 1600 / 15} <= {
        row[0] for row in actual
    }
    for word, estimate, total in actual:
        assert total == 1600
        assert max(counts[word] - 1600 / 30, 1600 / 30) <= estimate <= counts[word]


def test_new_stream_rejects_output_from_different_checkpoint(spark, stream):
    write_file(Path(stream.inbox, "a.txt"), "fig")
    words.count_stream_words(
        spark, stream.inbox, stream.state, stream.output
    ).awaitTermination()
    new_query = words.count_stream_words(
        spark, stream.inbox, f"{stream.state}-2", stream.output
    )
    with pytest.raises(StreamingQueryException, match="do not belong together"):
        new_query.awaitTermination()


def test_streaming_upserts_match_batch(spark, stream, awkward):
    def start_query():
        return upsert_cell_stream(
            spark, stream.inbox, stream.state, stream.output, files_per_batch=1
        )

    stream.run_table(start_query, awkward, "cell_puts")
    table = CellTable(spark, stream.output)
    puts_df = load_table(spark, awkward, "cell_puts")
    assert rows(table.cells()) == rows(
        latest_cells(puts_df.filter("col_family <> 'Personal'"))
    )
    assert rows(table.rejected()) == rows(puts_df.filter("col_family = 'Personal'"))
    assert get_latest_run(spark, stream.output).number == 3


def test_streaming_spam_predictions_match_batch(spark, stream, awkward, tmp_path):
    entries = (f"{index}\t{stem}" for index, stem in enumerate(STEMS, 1))
    model = write_file(tmp_path / "vocabulary.txt", *entries), load_weights(
        spark, awkward
    )

    def start_query():
        return scoring.score_mail_stream(
            spark, stream.inbox, *model, stream.state, stream.output, 1
        )

    stream.run_table(start_query, awkward, "mail_messages")
    assert rows(scoring.read_predictions(spark, stream.output)) == rows(
        spam_scoring(spark, awkward)
    )


def test_streaming_anomaly_alerts_match_batch(spark, stream, awkward):
    detectors = anomaly_detectors(spark, awkward)

    def start_query():
        return scoring.alert_on_readings(
            spark, stream.inbox, detectors, stream.state, stream.output, 1
        )

    stream.run_table(start_query, awkward, "sample_points")
    expected_df = find_anomalies(load_table(spark, awkward, "sample_points"), detectors)
    alerts = rows(scoring.read_alerts(spark, stream.output))
    assert alerts and alerts == rows(
        expected_df.select("point_id", "dataset", "log_density")
    )


def test_read_current_counts_opens_only_recent_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(words, "BATCHES_PER_SNAPSHOT", 3)
    stream = StreamHarness(tmp_path)
    opened_runs = set()
    original = RunLog.finished
    stream.run_text(
        spark, words.count_stream_words, [[f"all {word}"] for word in "abcdefg"]
    )
    monkeypatch.setattr(
        RunLog, "finished", lambda log, n: opened_runs.add(n) or original(log, n)
    )
    expected = sorted([("all", 7), *((word, 1) for word in "abcdefg")])
    assert rows(words.read_current_counts(spark, stream.output)) == expected
    assert min(opened_runs) == 5
