"""Output directories in which each job run commits its results atomically.

::

    output/
      run-0-5f0c2a1e/counts/part-...    run results, one subdirectory each
      reports/0000000000.json           commit marker, written last: run directory and metrics

An interrupted run writes no report, so its output is never visible to readers or later runs.
Nothing is overwritten or deleted. An output directory supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberloom.session import make_unique_path
from emberloom.sources.files import HadoopDirectory
from emberloom.sources.tables import column_named, create_small_df
from emberloom.sources.text import write_lines

logger = logging.getLogger(__name__)


@dataclass
class Run:
    """The output directory and reported metrics of a single run."""

    spark: SparkSession
    output: str
    number: int
    folder: str
    figures: dict = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)

    @property
    def location(self) -> str:
        """The directory containing all results of this run."""
        return f"{self.output}/{self.folder}"

    def path(self, name: str) -> str:
        """Return the path of the named result."""
        return f"{self.location}/{name}"

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table, record its row count in ``rows`` and read it back."""
        observation = Observation()
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        observed.write.parquet(self.path(name), partitionBy=list(partition_by) or None)
        self.rows[name] = observation.get["rows"]
        return self.read_table(name, df.schema).select(*map(column_named, df.columns))

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table written by this run."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write_lines(self, name: str, df: DataFrame, *fields: Column | str) -> None:
        """Write each row as a line of tab-separated fields."""
        write_lines(df, self.path(name), *fields)

    def write_ranking(self, name: str, ranking: DataFrame, *fields: str) -> DataFrame:
        """Write a top-N ranking as a table and as one rank-ordered text file in ``<name>_text``."""
        stored = self.write_table(name, ranking)
        self.write_lines(
            f"{name}_text", stored.coalesce(1).sortWithinPartitions("place"), *fields
        )
        return stored

    def set_aside(self, name: str, rejected: DataFrame) -> None:
        """Quarantine rejected rows for inspection and report their count."""
        self.write_table(name, rejected)
        self.report(**{name: self.rows[name]})

    def report(self, **figures: object) -> None:
        """Log metrics and add them to the run report."""
        self.figures.update(figures)
        for name, value in figures.items():
            logger.info("%s: %s", name, value)


class RunLog:
    """The log of committed runs in an output directory, numbered from 0."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = str(output).rstrip("/")
        self._reports = HadoopDirectory(spark, f"{self.output}/reports")
        self._latest: Run | None = None

    def finished(self, run_number: int) -> Run | None:
        """Return the given run, or ``None`` if it has not been committed."""
        name = f"{run_number:010d}.json"
        if not self._reports.holds(name):
            return None
        return Run(
            self.spark, self.output, run_number, **json.loads(self._reports.read(name))
        )

    def latest(self) -> Run | None:
        """Return the latest committed run. Once one is cached, only newer runs are looked up."""
        if self._latest is None and (name := self._reports.last_name("[0-9]*.json")):
            self._latest = self.finished(int(name.removesuffix(".json")))
        while self._latest and (next_run := self.finished(self._latest.number + 1)):
            self._latest = next_run
        return self._latest

    def read_latest(self, name: str, schema: str) -> DataFrame:
        """Read the named table from the latest committed run; empty if there are no runs yet."""
        run = self.latest()
        return (
            run.read_table(name, schema) if run else create_small_df(self.spark, schema)
        )

    def read_all(self, name: str, schema: str, first: int = 0) -> DataFrame:
        """Read the named table across all committed runs, starting at run number ``first``."""
        latest_run = self.latest()
        runs = map(
            self.finished, range(first, latest_run.number + 1 if latest_run else 0)
        )
        paths = [run.path(name) for run in runs if run and run.rows.get(name)]
        if not paths:
            return create_small_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    @contextmanager
    def start(self, run_number: int | None = None) -> Iterator[Run]:
        """Start a run, by default the next one, and commit it if the block exits without error."""
        if run_number is None:
            latest_run = self.latest()
            run_number = latest_run.number + 1 if latest_run else 0
        run = Run(
            self.spark,
            self.output,
            run_number,
            f"run-{run_number}-{uuid.uuid4().hex[:8]}",
        )
        yield run
        report = {"folder": run.folder, "figures": run.figures, "rows": run.rows}
        self._reports.publish(f"{run_number:010d}.json", json.dumps(report, indent=2))
        logger.info("published %s/%s", self.output, run.folder)


def start_run(spark: SparkSession, output: str | None) -> AbstractContextManager[Run]:
    """Start the next run in ``output``, defaulting to a unique path in the shared directory."""
    return RunLog(spark, output or make_unique_path(spark, "results")).start()
