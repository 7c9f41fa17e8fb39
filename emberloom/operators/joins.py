"""An equi-join that handles heavily skewed join keys."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from emberloom.session import get_broadcast_threshold, checkpoint

HOT_KEYS = 10_000
_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8


def _variable_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return F.coalesce(F.octet_length(field.name), F.lit(0))
    if isinstance(field.dataType, ArrayType):
        return F.greatest(F.size(field.name), F.lit(0)) * _FIELD_BYTES
    return F.lit(0)


def fits_broadcast(df: DataFrame, rows: int | None = None) -> bool:
    """Check whether a table of numbers, strings and numeric arrays fits the broadcast threshold.

    Estimating the size scans the table. If all columns are numeric scalars, pass the row count as
    ``rows`` to skip the scan.
    """
    fixed_bytes = _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)
    if rows is None:
        total_bytes = df.agg(
            F.sum(sum(map(_variable_bytes, df.schema), F.lit(fixed_bytes)))
        ).first()[0]
    else:
        total_bytes = rows * fixed_bytes
    return (total_bytes or 0) <= get_broadcast_threshold(df.sparkSession)


@dataclass
class FactTable:
    """A large table with a possibly skewed join ``key``, reusable across dimension joins.

    A dimension must have unique keys. If it :func:`fits_broadcast`, it is broadcast. Otherwise only
    its rows for the ``HOT_KEYS`` most frequent keys are, and the remaining facts, where no key has
    more than 1/``HOT_KEYS`` of all rows, use a shuffle join. That reads both sides more than once,
    so ``costly`` facts are checkpointed first, and a dimension should be a table or a checkpoint.
    """

    frame: DataFrame
    key: str
    costly: bool = False

    @cached_property
    def _rereadable(self) -> DataFrame:
        return checkpoint(self.frame) if self.costly else self.frame

    @cached_property
    def _hot_keys(self) -> DataFrame:
        counts = self._rereadable.groupBy(F.col(self.key).alias("_hot_key")).count()
        return checkpoint(
            counts.orderBy(F.desc("count")).limit(HOT_KEYS).select("_hot_key")
        )

    def _part(self, df: DataFrame, hot: bool) -> DataFrame:
        is_hot = F.col(self.key).eqNullSafe(F.col("_hot_key"))
        return df.join(
            F.broadcast(self._hot_keys), is_hot, "left_semi" if hot else "left_anti"
        )

    def join(
        self, dimension: DataFrame, how: str = "inner", rows: int | None = None
    ) -> DataFrame:
        """Join a dimension with an inner or any left join; see :func:`fits_broadcast` for ``rows``."""
        if fits_broadcast(dimension, rows):
            return self.frame.join(F.broadcast(dimension), self.key, how)
        hot_dimension = F.broadcast(self._part(dimension, hot=True))
        hot_joined = self._part(self._rereadable, hot=True).join(
            hot_dimension, self.key, how
        )
        cold_joined = self._part(self._rereadable, hot=False).join(
            dimension, self.key, how
        )
        return hot_joined.unionByName(cold_joined)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    rows: int | None = None,
    costly: bool = False,
) -> DataFrame:
    """Join ``facts`` to a single dimension using :class:`FactTable`."""
    return FactTable(facts, key, costly).join(dimension, how, rows)
