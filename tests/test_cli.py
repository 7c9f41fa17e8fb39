"""Tests for the command-line interface."""

import pytest

from emberloom.cli import build_parser, main
from emberloom.streaming.words import read_current_counts
from tests.support import get_latest_run, rows, write_file, read_output_lines


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["cluster-named-points", "in"],
        ["classify-with-forest", "a", "b"],
        ["list-orphans"],
    ],
)
def test_missing_arguments_exit_with_usage_error(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
    assert "required" in capsys.readouterr().err


def test_option_types_are_inferred_from_job():
    args = build_parser().parse_args(
        ["learning-rate-histories", "d", "--rates", "1", "2", "--steps", "3"]
    )
    assert (args.data_dir, args.rates, args.steps) == ("d", [1.0, 2.0], 3)
    assert "measure-distances" in build_parser().format_help()


def test_file_job_writes_output(spark, tmp_path, output):
    main(
        [
            "list-top-pages",
            write_file(tmp_path / "a.txt", "1: 2 2 3"),
            output,
            "--n",
            "1",
        ]
    )
    assert read_output_lines(get_latest_run(spark, output), "top_pages_text") == [
        "2\t2"
    ]


def test_csv_job_reads_input_and_saves_result(spark, tmp_path, output):
    cars_path = write_file(tmp_path / "cars.csv", '"A, 1",0', "B,1", "C,100", "D,?")
    save_path = str(tmp_path / "saved")
    main(
        [
            "cluster-named-points",
            cars_path,
            output,
            "--measures",
            "1",
            "--k",
            "2",
            "--save",
            save_path,
        ]
    )
    cluster_by_name = dict(
        rows(spark.read.parquet(save_path).select("name", "cluster"))
    )
    assert cluster_by_name["A, 1"] == cluster_by_name["B"] != cluster_by_name["C"]
    assert get_latest_run(spark, output).figures == {"malformed_lines": 1}


def test_streaming_job_processes_available_data_and_stops(spark, tmp_path, output):
    write_file(tmp_path / "in" / "a.txt", "Fig the fig")
    main(
        [
            "count-stream-words",
            str(tmp_path / "in"),
            str(tmp_path / "state"),
            output,
            "--normalize",
        ]
    )
    assert rows(read_current_counts(spark, output)) == [("fig", 2)]
