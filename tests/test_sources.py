"""Tests for file formats, saved model parameters and run output directories."""

from pathlib import Path

import numpy as np
import pytest

from emberloom.sources import points, text
from emberloom.sources.parameters import (
    load_matrices,
    create_parameter_table,
    read_parameters,
)
from emberloom.sources.runs import RunLog, start_run
from emberloom.sources.tables import collect_model, create_small_df
from tests.support import get_latest_run, rows, write_file


def test_key_values_round_trip(spark, output):
    bom = "\N{BYTE ORDER MARK}"
    pairs = [
        (f"{bom}first", "x"),
        (bom, ""),
        ("", ""),
        ("", "v"),
        (" k ", ' "a"\tb\\ '),
        ("é", "\t"),
    ]
    df = create_small_df(
        spark, "record_key string, record_value string", pairs
    ).coalesce(1)
    text.write_key_values(df, output)
    assert rows(text.read_key_values(spark, output)) == sorted(pairs)


def test_dictionary_round_trip(spark, output):
    entries = [
        (-1, " padded\t"),
        (2, ""),
        (3, "two\r\nlines"),
        (2**62, "C:\\new\\\\n\\"),
    ]
    text.write_dictionary(
        create_small_df(spark, "k bigint, v string", [*entries, (5, None)]),
        output,
        "k",
        "v",
    )
    assert rows(text.read_dictionary(spark, output)) == entries


def test_read_dictionary_preserves_source_ids(spark, tmp_path):
    path = write_file(
        tmp_path / "titles.txt", "7 Slow River (1995)", "", "no id", "3\tmill"
    )
    assert rows(text.read_dictionary(spark, path)) == [
        (3, "mill"),
        (7, "Slow River (1995)"),
    ]


def test_documents_round_trip(spark, tmp_path):
    documents = [("1.txt", "\N{BYTE ORDER MARK}a\r\nb\n\n "), ("two words%.gz", "𐐀")]
    documents_dir = str(tmp_path / "mail box")
    text.write_documents(
        create_small_df(spark, "file_name string, text string", documents),
        documents_dir,
    )
    expected = [(name, body, len(body.encode())) for name, body in documents]
    assert rows(text.read_documents(spark, documents_dir)) == expected


def test_csv_lines_get_first_matching_status(spark, tmp_path):
    expected_statuses = {
        "1, .5 ,+2.e-1": "ok",
        "  ": "blank",
        "1,2": "field_count",
        "1,2,3,": "field_count",
        "a,b,c,d": "field_count",
        **{
            f"1,{invalid_value},3": "bad_number"
            for invalid_value in ("", "NaN", "1e999", "0x1p3", '"2"', "2d", "\t2", ".")
        },
    }
    parsed_df = points.read_labeled_points(
        spark, write_file(tmp_path / "a.csv", *expected_statuses), "xyz"
    )
    assert dict(rows(parsed_df.select("line", "status"))) == expected_statuses
    assert rows(parsed_df.select("features", "target").dropna("all")) == [
        ([1.0, 0.5], 0.2)
    ]


def test_ignored_label_value_is_not_validated(spark, tmp_path):
    path = write_file(tmp_path / "a.csv", '1,2,"', "3,4,", "5,6", "7,8,9,10")
    valid_df = points.read_labeled_points(spark, path, "xyz", keep_label=False).filter(
        "status = 'ok'"
    )
    assert rows(valid_df.select("features", "target")) == [
        ([1.0, 2.0], None),
        ([3.0, 4.0], None),
    ]


def test_read_named_points_unquotes_names(spark, tmp_path):
    lines = [
        '" a, ""b""",1,2',
        '5" wheel,3,4',
        '"",5,6',
        "#1\\,7,8",
        '"open,1,2',
        '"a"b,1,2',
        "x,1",
    ]
    parsed_df = points.read_named_points(
        spark, write_file(tmp_path / "a.csv", *lines), "xy"
    )
    assert rows(parsed_df.filter("status = 'ok'").select("features", "name")) == [
        ([1.0, 2.0], ' a, "b"'),
        ([3.0, 4.0], '5" wheel'),
        ([5.0, 6.0], ""),
        ([7.0, 8.0], "#1\\"),
    ]


def test_parameters_round_trip(spark, output):
    matrix = np.arange(6.0).reshape(2, 3) / 7
    create_parameter_table(spark, {"m": matrix, "other": [1.0]}).repartition(
        2
    ).write.parquet(output)
    assert np.array_equal(
        load_matrices(read_parameters(spark, output), {"m": (2, None)})[0], matrix
    )


@pytest.mark.parametrize(
    ("kept", "shapes", "complaint"),
    [
        ("true", {"m": (2, 4)}, "shape"),
        ("true", {"absent": (2, 3)}, "no matrix"),
        ("i = 2 OR j <> 1", {"m": (2, 3)}, "every position"),
    ],
)
def test_load_matrices_rejects_invalid_parameters(spark, kept, shapes, complaint):
    with pytest.raises(ValueError, match=complaint):
        load_matrices(
            create_parameter_table(spark, {"m": np.ones((2, 3))}).filter(kept), shapes
        )


def test_collect_model_enforces_max_rows(spark):
    with pytest.raises(ValueError, match="at most 5 rows"):
        collect_model(spark.range(10**12), "ids", max_rows=5)


def test_interrupted_run_is_not_committed_and_does_not_affect_later_runs(spark, output):
    unrelated_file = Path(write_file(Path(output) / "notes.txt", "keep me"))
    with start_run(spark, output) as run:
        run.write_table("ids", spark.range(2))
    with pytest.raises(KeyboardInterrupt), start_run(spark, output) as run:
        run.write_table("ids", spark.range(10, 20))
        raise KeyboardInterrupt
    assert get_latest_run(spark, output).rows == {"ids": 2}
    with start_run(spark, output) as run:
        run.write_table("ids", spark.range(5, 6))
        run.report(note="done")
    assert (
        get_latest_run(spark, output).number,
        get_latest_run(spark, output).figures,
    ) == (1, {"note": "done"})
    assert rows(RunLog(spark, output).read_all("ids", "id bigint")) == [
        (0,),
        (1,),
        (5,),
    ]
    assert unrelated_file.exists()


def test_concurrent_runs_reject_second_commit(spark, output):
    with pytest.raises(FileExistsError), start_run(spark, output):
        with start_run(spark, output) as inner_run:
            inner_run.report(winner=True)
    assert get_latest_run(spark, output).figures == {"winner": True}
