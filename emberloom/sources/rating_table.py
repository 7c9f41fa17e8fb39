"""An append-only ratings table."""

from pyspark.sql import DataFrame, SparkSession

from emberloom.operators.ratings import find_new_ratings
from emberloom.sources.runs import RunLog
from emberloom.sources.tables import SCHEMAS


class RatingTable:
    """A ratings table that commits each append atomically as one run in its directory."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._runs = RunLog(spark, location)

    def ratings(self) -> DataFrame:
        """Return all stored ``(user_id, film_id, rating, is_new)`` rows."""
        return self._runs.read_all("ratings", SCHEMAS["film_ratings"])

    def append(self, incoming_ratings: DataFrame) -> int:
        """Idempotently append valid ratings not yet in the table and return the number added."""
        with self._runs.start() as run:
            run.write_table(
                "ratings", find_new_ratings(self.ratings(), incoming_ratings)
            )
        return run.rows["ratings"]
