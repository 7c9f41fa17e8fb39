"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each input row into a struct alongside the given columns, avoiding name collisions."""
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias(ROW), *aliased)


def unwrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Unpack the struct created by :func:`wrap_rows`, adding or replacing the given columns."""
    row = F.col(ROW)
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias(ROW)).select(f"{ROW}.*")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def sanitize_utf8(text: Column | str) -> Column:
    """Convert null to an empty string and invalid UTF-8 bytes to replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Return a document key that is stable across recomputation, even for duplicate or null ids."""
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64("text")))


def first_document(*tie_breakers: str) -> Column:
    """Aggregate to the smallest ``(doc_id, *tie_breakers)``, ordering null ids last."""
    return F.min(F.struct(F.isnull("doc_id"), "doc_id", *tie_breakers))
