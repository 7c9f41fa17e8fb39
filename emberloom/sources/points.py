"""Parse headerless numeric CSV files against a declared schema.

Spark's CSV parser also accepts ``NaN``, ``0x1p3`` and quoted numbers, so lines are validated with
a strict regex as well. Each row keeps its other columns and gains a ``status`` column.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emberloom.functions.evaluation import once
from emberloom.sources.runs import Run
from emberloom.sources.text import read_numbered_lines

_DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
_NAME_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def _record(text: Column, numeric_fields: Sequence[str], named: bool = False) -> Column:
    """Parse a CSV line into a struct, or return null unless it has exactly the declared fields."""
    parts = [_NAME_PATTERN] * named + [_DECIMAL_PATTERN] * len(numeric_fields)
    schema = ", ".join(
        ["name string"] * named + [f"`{field}` double" for field in numeric_fields]
    )
    return F.when(
        text.rlike(rf"\A{','.join(parts)}\z"), F.from_csv(text, schema, {"escape": '"'})
    )


def _numbers(struct_column: str, fields: Sequence[str]) -> Column:
    return F.array(*(f"{struct_column}.`{field}`" for field in fields))


def _is_blank() -> Column:
    return F.coalesce(F.trim("line"), F.lit("")) == ""


def _all_finite() -> Column:
    return (F.array_min("_numbers") > -math.inf) & (F.array_max("_numbers") < math.inf)


def _null_unless_ok(value: Column) -> Column:
    return F.when(F.col("status") == "ok", value)


def _add_labeled_point_columns(
    parsed: DataFrame, values: Column, field_count: Column
) -> DataFrame:
    comma_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(",")))
    status = (
        F.when(_is_blank(), "blank")
        .when(comma_count + 1 != field_count, "field_count")
        .when(_all_finite(), "ok")
        .otherwise("bad_number")
    )
    validated = parsed.withColumn("_numbers", values).withColumn("status", once(status))
    point_columns = {
        "features": _null_unless_ok(F.slice("_numbers", 1, field_count - 1)),
        "target": _null_unless_ok(F.get("_numbers", field_count - 1)),
    }
    return validated.withColumns(point_columns).drop("_record", "_numbers")


def parse_labeled_points(
    lines: DataFrame, fields: Sequence[str], keep_label: bool = True
) -> DataFrame:
    """Add ``status``, ``features`` and ``target`` to lines whose last field is the target.

    The status is ``blank``, ``field_count``, ``bad_number`` or ``ok``, and only ``ok`` rows have
    parsed values. If ``keep_label`` is false, the last field is not parsed and the target is null.
    """
    numeric_fields = fields if keep_label else fields[:-1]
    text = (
        F.col("line")
        if keep_label
        else F.substring_index("line", ",", len(numeric_fields))
    )
    parsed = lines.withColumn("_record", once(_record(text, numeric_fields)))
    return _add_labeled_point_columns(
        parsed, _numbers("_record", numeric_fields), F.lit(len(fields))
    )


def parse_labeled_files(
    lines: DataFrame, fields_by_file: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Like :func:`parse_labeled_points`, for several files in one pass, keyed by ``file_name``."""
    records, value_arrays, field_counts = [], [], []
    for file_index, (file_name, fields) in enumerate(fields_by_file.items()):
        in_file = F.col("file_name") == file_name
        records.append(
            F.when(in_file, _record(F.col("line"), fields)).alias(f"file{file_index}")
        )
        value_arrays.append(
            F.when(in_file, _numbers(f"_record.file{file_index}", fields))
        )
        field_counts.append(F.when(in_file, len(fields)))
    matched_lines = lines.filter(F.col("file_name").isin(list(fields_by_file)))
    parsed = matched_lines.withColumn("_record", once(F.struct(*records)))
    return _add_labeled_point_columns(
        parsed, F.coalesce(*value_arrays), F.coalesce(*field_counts)
    )


def parse_named_points(lines: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Add ``status``, ``name`` and ``features`` to lines containing a name and numeric features.

    A quoted name may contain commas and doubled quotes. The status is ``blank``, ``malformed`` or
    ``ok``.
    """
    status = (
        F.when(_is_blank(), "blank").when(_all_finite(), "ok").otherwise("malformed")
    )
    parsed = lines.withColumn(
        "_record", once(_record(F.col("line"), feature_names, named=True))
    )
    parsed = parsed.withColumn("_numbers", _numbers("_record", feature_names))
    return parsed.withColumn("status", status).select(
        *lines.columns,
        "status",
        _null_unless_ok(F.coalesce("_record.name", F.lit(""))).alias("name"),
        _null_unless_ok(F.col("_numbers")).alias("features"),
    )


def validate_binary_target(points: DataFrame) -> DataFrame:
    """Set the status to ``bad_label`` for parsed rows whose target is neither 0 nor 1."""
    status = F.when(~F.col("target").isin(0, 1), "bad_label").otherwise(F.col("status"))
    return points.withColumn("status", status)


def read_labeled_points(
    spark: SparkSession, path: str, fields: Sequence[str], keep_label: bool = True
) -> DataFrame:
    """Read a file or directory and parse it with :func:`parse_labeled_points`."""
    return parse_labeled_points(read_numbered_lines(spark, path), fields, keep_label)


def read_named_points(
    spark: SparkSession, path: str, feature_names: Sequence[str]
) -> DataFrame:
    """Read a file or directory and parse it with :func:`parse_named_points`."""
    return parse_named_points(read_numbered_lines(spark, path), feature_names)


def write_points(
    run: Run, parsed: DataFrame, name: str = "lines", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write parsed rows partitioned by ``verdict`` (``accepted`` or ``rejected``).

    Rejected rows keep their raw text and are counted in the run report. Later passes read the
    stored values instead of parsing the input again.
    """
    is_valid = F.col("status") == "ok"
    observation = Observation()
    flagged = parsed.withColumns(
        {
            "line": F.when(~is_valid, F.col("line")),
            "verdict": F.when(is_valid, "accepted").otherwise("rejected"),
        }
    )
    observed = flagged.observe(
        observation, F.count_if(~is_valid).alias(f"malformed_{name}")
    )
    stored_points = run.write_table(name, observed, ["verdict", *partition_by])
    run.report(**observation.get)
    return stored_points


def accepted(stored_points: DataFrame) -> DataFrame:
    """Return the accepted rows without the raw text and validation columns."""
    return stored_points.filter(F.col("verdict") == "accepted").drop(
        "line", "status", "verdict"
    )
