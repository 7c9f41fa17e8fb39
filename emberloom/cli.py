"""Command-line interface: ``python -m emberloom COMMAND ...``.

Commands are generated from function signatures, so the help text stays in sync with the code.
Names are hyphenated, required parameters become positional arguments, and the rest become options.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberloom.jobs import (
    cells,
    classification,
    clustering,
    films,
    links,
    mail,
    points,
    regression,
    tables,
    titles,
)
from emberloom.plans import all_plans
from emberloom.session import create_session
from emberloom.streaming import lines, puts, scoring, words

JOBS = (
    titles.count_title_words,
    titles.list_top_title_words,
    titles.describe_top_title_words,
    links.load_links,
    links.list_orphans,
    links.list_top_pages,
    links.rank_league,
    links.label_components,
    links.measure_distances,
    cells.load_puts,
    cells.compact_cell_table,
    cells.scan_cell_table,
    regression.fit_profit,
    regression.fit_house_prices,
    regression.fit_until_flat,
    classification.train_admissions,
    classification.train_chip_test,
    classification.score_chips,
    classification.classify_with_forest,
    clustering.load_named_points,
    clustering.cluster_named_points,
    mail.load_mail_folder,
    mail.encode_messages,
    mail.train_spam_filter,
    mail.classify_mail_folder,
    points.fit_components,
    points.project_points,
    points.predict_with_polynomial,
    points.train_linear_svm,
    points.classify_with_linear_svm,
    points.train_gaussian_svm,
    points.classify_with_gaussian_svm,
    points.train_anomaly_detectors,
    points.list_anomalies,
    tables.fit_table_bases,
    tables.project_table,
    tables.train_table_svm,
    tables.classify_table,
    films.recommend_to_newcomers,
    films.recommend_with_model,
    films.cross_validate_ratings,
    lines.ingest_lines,
    words.count_stream_words,
    words.track_top_words,
    words.report_top_words,
    words.track_frequent_words,
    puts.upsert_cell_stream,
    scoring.score_mail_stream,
    scoring.alert_on_readings,
)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type, options = parameter.annotation, {}
    if typing.get_origin(param_type) is Sequence:
        (param_type,), options = typing.get_args(param_type), {"nargs": "+"}
    if param_type is bool:
        options["action"] = argparse.BooleanOptionalAction
    elif param_type in (int, float):
        options["type"] = param_type
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **options
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job and plan."""
    parser = argparse.ArgumentParser(
        prog="emberloom", description="Analytics jobs on PySpark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in (*JOBS, *all_plans()):
        description = inspect.getdoc(function)
        signature = inspect.signature(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=description.splitlines()[0].replace("``", ""),
            description=description.replace("``", ""),
        )
        for parameter in signature.parameters.values():
            if parameter.annotation is not SparkSession:
                _add_parameter(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save", help="store the returned rows as a new Parquet table"
            )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.set_defaults(function=function)
    return parser


def _call(spark: SparkSession, function: Callable, args: argparse.Namespace) -> object:
    kwargs = {}
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.annotation is SparkSession:
            kwargs[name] = spark
        elif typing.get_origin(parameter.annotation) is typing.Annotated:
            _, reader = typing.get_args(parameter.annotation)
            kwargs[name] = reader(spark, getattr(args, name))
        else:
            kwargs[name] = getattr(args, name)
    return function(**kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then await its streaming query, or save or show its batch result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("emberloom").setLevel(logging.INFO)
    spark_conf = dict(setting.partition("=")[::2] for setting in args.conf)
    result = _call(
        create_session(args.function.__name__, spark_conf), args.function, args
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.save:
        result.write.parquet(args.save)
    else:
        result.show()
