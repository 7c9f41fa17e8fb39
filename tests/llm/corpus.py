"""Helpers for building small test corpora. All texts, pages and addresses are synthetic."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.sources.tables import create_small_df

SYLLABLES = {
    "en": "th er an in ing ed ly st wh ou".split(),
    "de": "sch ung keit ä ö ü ß ein pf tz".split(),
    "fr": "é è ê ç eau oi que aux ier elle".split(),
}


def generate_text(seed: object, num_words: int, language: str = "en") -> str:
    """Generate deterministic synthetic text from the syllables of ``language``."""
    rng = random.Random(str(seed))
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    return create_small_df(spark, schema, rows).repartition(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows."""
    return create_df(spark, "doc_id bigint, text string", rows)


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``(vec_id, embedding, label)`` rows."""
    return create_df(spark, "vec_id bigint, embedding array<float>, label int", rows)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each with its own name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in names))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a warehouse table into a list of dicts without using Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def find_component_ids(ids: list, adjacency: list[list[int]]) -> list:
    """Return the smallest non-null ID in each row's connected component."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            visited, stack = {start}, [start]
            while stack:
                unvisited = set(adjacency[stack.pop()]) - visited
                visited |= unvisited
                stack += unvisited
            min_id = min(
                (ids[row] for row in visited if ids[row] is not None), default=None
            )
            component_ids |= dict.fromkeys(visited, min_id)
    return [component_ids[row] for row in range(len(ids))]
