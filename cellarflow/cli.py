"""Command-line interface: ``python -m cellarflow <command>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow import presets
from cellarflow.jobs import ingest, preprocess, refresh, workflow
from cellarflow.jobs.create_ratings import create_ratings
from cellarflow.jobs.train import train_and_recommend
from cellarflow.models.collaborative import MAX_ITERATIONS, TOLERANCE
from cellarflow.models.forest import MAX_LOTS
from cellarflow.operators.modes import fill_by_group_mode
from cellarflow.operators.weighted import weighted_sample
from cellarflow.plans import (
    catalogs,
    collaborative,
    content,
    profiles,
    ratings,
    recommendations,
    sampling,
    streams,
    text,
)
from cellarflow.session import build_session
from cellarflow.sources.csv_audit import audit_csv
from cellarflow.sources.csv_files import MISSING_MARKERS, read_csv
from cellarflow.sources.dialects import Dialect
from cellarflow.sources.tables import collect_stop_words
from cellarflow.streaming.runner import run_available_now
from cellarflow.workspace import store

_MAX_DISPLAY_ROWS = 30
_PATH_ARG_HELP = {
    "shop_path": "the shop's UTF-16 export files",
    "reviews_path": "review CSV files",
    "ratings_path": "rating CSV files",
    "output_path": "folder for the rating CSV files",
    "prepared_folder": "the output of preprocess",
    "output_folder": "folder for the results and reports",
    "data_dir": "folder of the Parquet input tables",
    "work_folder": "folder for the stored tables; use the same one to continue",
    "table": "any Parquet table",
    "files": "any CSV file, folder or pattern, with a header",
    "result": "Parquet folder for the result; it must not exist yet",
    "inbox": "folder in which Parquet files arrive",
}


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries, keyed by name."""
    return _discover_functions(
        catalogs,
        ratings,
        profiles,
        text,
        sampling,
        collaborative,
        content,
        recommendations,
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print the first rows of its result. Reports are logged."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cellarflow").setLevel(logging.INFO)
    spark = spark or build_session()
    if arguments.get("stop_words"):
        arguments["stop_words"] = collect_stop_words(
            spark.read.text(arguments["stop_words"])
        )
    result = command(spark, **arguments)
    if result is not None:
        result.show(max(_MAX_DISPLAY_ROWS, arguments.get("n", 0)), truncate=60)


def _preprocess(spark: SparkSession, **arguments) -> DataFrame:
    return preprocess.control_totals(preprocess.preprocess(spark, **arguments))


def _convert(spark: SparkSession, **paths: str) -> DataFrame:
    return ingest.list_records(ingest.convert_files(spark, **paths))


def _import_csv(
    spark: SparkSession,
    files: str,
    result: str,
    schema: str | None,
    missing: Sequence[str],
    **dialect,
) -> DataFrame:
    read_csv(spark, files, schema, Dialect(**dialect), missing).write.parquet(result)
    return spark.read.parquet(result)


def _audit_csv(spark: SparkSession, files: str, result: str, **dialect) -> DataFrame:
    audit_csv(spark, files, Dialect(**dialect)).write.parquet(result)
    return spark.read.parquet(result)


def _sample(
    spark: SparkSession, table: str, result: str, quota: str, **arguments
) -> DataFrame:
    df = spark.read.parquet(table)
    weighted_sample(
        df, quota=quota if quota in df.columns else F.expr(quota), **arguments
    ).write.parquet(result)
    return spark.read.parquet(result)


def _fill(spark: SparkSession, table: str, result: str, **arguments) -> DataFrame:
    fill_by_group_mode(spark.read.parquet(table), **arguments).write.parquet(result)
    return spark.read.parquet(result)


def _recommend(
    spark: SparkSession,
    data_dir: str,
    user_id: str,
    n: int,
    forest: str | None,
    refreshed: str | None,
    **preferences: str | None,
) -> DataFrame:
    persona = preferences if any(preferences.values()) else None
    return recommendations.recommend_for_user(
        spark, data_dir, user_id, n, persona, forest, refreshed
    )


def _refresh(spark: SparkSession, data_dir: str, work_folder: str) -> DataFrame:
    refresh.refresh(spark, data_dir, work_folder)
    return refresh.read_published_lists(spark, work_folder)


def _query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None,
    settings: Sequence[str],
) -> DataFrame:
    query = get_query_registry()[name]
    result = query(
        spark, data_dir, **dict(_parse_setting(query, setting) for setting in settings)
    )
    return store(result, output) if output else result


def _parse_setting(query: Callable, setting: str) -> tuple[str, object]:
    """Parse ``name=value`` into a query argument. Values are decoded as JSON unless the parameter is a string."""
    name, _, value = setting.partition("=")
    parameters = _get_optional_parameters(query)
    if name not in parameters:
        raise SystemExit(
            f"{query.__name__} has no parameter {name!r}; it has: {', '.join(parameters) or 'none'}."
        )
    try:
        return name, (
            value
            if parameters[name].annotation in (str, str | None)
            else json.loads(value)
        )
    except json.JSONDecodeError:
        raise SystemExit(
            f"{name} takes a number, a list or an object in JSON, not {value!r}."
        ) from None


def _get_optional_parameters(function: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(function).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.default is not parameter.empty
    }


def _format_help_entry(name: str, function: Callable) -> str:
    parameters = "".join(
        f" [{parameter}]" for parameter in _get_optional_parameters(function)
    )
    return f"{name}{parameters}\n    {function.__doc__.splitlines()[0]}"


def _stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    inbox: str,
    work_folder: str,
    follow: bool,
) -> None:
    writer = _discover_functions(streams)[name](spark, data_dir, inbox, work_folder)
    if follow:
        writer.start().awaitTermination()
    else:
        run_available_now(writer)


def _discover_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cellarflow",
        description="Wine catalog preparation and recommendation on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        command: Callable,
        summary: str,
        *paths: str,
        registry: Mapping[str, Callable] | None = None,
    ):
        """Register a subcommand with its path arguments and return its ``add_argument`` method."""
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        subparser.formatter_class = argparse.ArgumentDefaultsHelpFormatter
        if registry:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                _format_help_entry(key, entry) for key, entry in registry.items()
            )
            subparser.add_argument(
                "name",
                choices=registry,
                metavar="name",
                help="one of those listed below",
            )
        for path in paths:
            subparser.add_argument(path, help=_PATH_ARG_HELP[path])
        return subparser.add_argument

    run_paths = "shop_path", "reviews_path", "output_folder"
    add_run_arg = add_command(
        "run",
        workflow.run_workflow,
        "create ratings, preprocess and train in one go",
        *run_paths,
    )
    add_answer_arg = add_command(
        "answer",
        workflow.answer_request,
        "recommend to a user from what run stored",
        "output_folder",
    )

    add_create_arg = add_command(
        "create-ratings",
        create_ratings,
        "derive a rating file from the shop",
        "shop_path",
        "output_path",
    )
    for add_arg in (add_create_arg, add_run_arg):
        add_arg(
            "--users",
            dest="n_users",
            type=int,
            default=presets.USER_COUNT,
            help="users to draw",
        )
        add_arg(
            "--persona-weight",
            type=float,
            default=presets.PERSONA_WEIGHT,
            help="influence of the user's fit",
        )
        add_arg(
            "--noise",
            type=float,
            default=presets.RATING_NOISE,
            help="standard deviation, in stars",
        )
        add_arg(
            "--quota-factor",
            type=float,
            default=presets.QUOTA_FACTOR,
            help="raters per listed rating",
        )

    raw_paths = "shop_path", "reviews_path", "ratings_path"
    for add_arg in (
        add_command(
            "preprocess",
            _preprocess,
            "clean, align and profile the raw files",
            *raw_paths,
            "output_folder",
        ),
        add_command(
            "load",
            ingest.load_tables,
            "convert the raw files to the Parquet input tables",
            *raw_paths,
            "data_dir",
        ),
        add_run_arg,
    ):
        add_arg(
            "--stop-words",
            help="text file with one word per line, in place of Spark's English list",
        )

    add_command(
        "convert",
        _convert,
        "store only the raw files' records, numbered by position",
        *raw_paths,
        "data_dir",
    )

    train_paths = "ratings_path", "prepared_folder", "output_folder"
    add_train_arg = add_command(
        "train",
        train_and_recommend,
        "train and evaluate both models, and recommend to a user",
        *train_paths,
    )
    add_recommend_arg = add_command(
        "recommend", _recommend, "recommend to a user or a persona", "data_dir"
    )
    for add_arg in (add_create_arg, add_train_arg, add_run_arg):
        add_arg("--seed", type=int, default=presets.SEED, help="seed of all draws")
    for add_arg in (add_train_arg, add_run_arg):
        add_arg(
            "--max-passes",
            type=int,
            default=MAX_ITERATIONS,
            help="most passes of the factorization",
        )
        add_arg(
            "--tolerance",
            type=float,
            default=TOLERANCE,
            help="relative gain of a pass at which it has converged",
        )
        add_arg(
            "--max-lots",
            type=int,
            default=MAX_LOTS,
            help="most lots of equal rows for the forest's bootstrap",
        )
    for add_arg in (add_train_arg, add_recommend_arg, add_answer_arg):
        add_arg(
            "--user",
            dest="user_id",
            default=presets.EXAMPLE_USER,
            help="whom to recommend to",
        )
    for add_arg in (add_train_arg, add_recommend_arg, add_answer_arg, add_run_arg):
        add_arg("-n", type=int, default=presets.DEFAULT_TOP_N, help="length of a list")
    add_recommend_arg(
        "--forest", help="a stored forest to score with, in place of the pattern shares"
    )
    add_recommend_arg(
        "--refreshed", help="the work folder of refresh, to reuse its pattern shares"
    )
    for facet in presets.FACETS:
        add_recommend_arg(
            f"--{facet.name}",
            dest=facet.preference,
            choices=facet.values,
            help="part of a persona to use",
        )

    add_command(
        "refresh",
        _refresh,
        "bring every user's published list up to date",
        "data_dir",
        "work_folder",
    )

    add_import_arg = add_command(
        "import-csv",
        _import_csv,
        "store CSV files of any size as a typed table",
        "files",
        "result",
    )
    add_import_arg(
        "--schema",
        help="the columns, as in 'id long, name string'; inferred if not given",
    )
    add_import_arg(
        "--missing",
        nargs="*",
        default=MISSING_MARKERS,
        help="texts that stand for a missing value",
    )
    for add_arg in (
        add_import_arg,
        add_command(
            "audit-csv",
            _audit_csv,
            "list the malformed records of CSV files",
            "files",
            "result",
        ),
    ):
        add_arg(
            "--separator",
            default=Dialect.separator,
            help="the character between fields",
        )
        add_arg(
            "--encoding",
            default=Dialect.encoding,
            help="such as UTF-16 or windows-1252",
        )
        add_arg(
            "--cr",
            dest="line_end",
            action="store_const",
            const="\r",
            default="\n",
            help="lines end in CR alone",
        )
        add_arg(
            "--single-line",
            dest="multi_line",
            action="store_false",
            help="every line is a record",
        )
        add_arg(
            "--max-record-bytes",
            type=int,
            default=Dialect.max_record_bytes,
            help="for a record of several lines",
        )

    add_arg = add_command(
        "sample",
        _sample,
        "draw weighted rows from each group of a table",
        "table",
        "result",
    )
    add_arg(
        "--key", nargs="+", required=True, help="columns that tell a group's rows apart"
    )
    add_arg("--group", nargs="*", default=[], help="columns that make the groups")
    add_arg("--weight", required=True, help="column of the weights")
    add_arg(
        "--quota",
        required=True,
        help="rows per group: a number, a column, or SQL such as 'ceil(count(*) / 10)'",
    )
    add_arg("--seed", type=int, default=presets.SEED, help="seed of all draws")
    add_arg(
        "--with-chance",
        action="store_true",
        help="add each pick's chance, for estimating sums over the table",
    )

    add_arg = add_command(
        "fill",
        _fill,
        "fill a table's gaps with each group's most frequent value",
        "table",
        "result",
    )
    add_arg("--group", nargs="+", required=True, help="columns that make the groups")
    add_arg("--columns", nargs="+", required=True, help="columns to fill")

    add_arg = add_command(
        "query",
        _query,
        "run a ready-made query",
        "data_dir",
        registry=get_query_registry(),
    )
    add_arg("--output", help="Parquet folder for the whole result")
    add_arg(
        "--set",
        dest="settings",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query; its own 'output' names the folder for what it stores, 'stored' one to load",
    )

    stream_paths = "data_dir", "inbox", "work_folder"
    add_arg = add_command(
        "stream",
        _stream,
        "process the files that have arrived",
        *stream_paths,
        registry=_discover_functions(streams),
    )
    add_arg(
        "--follow", action="store_true", help="keep running and wait for more files"
    )
    return parser
