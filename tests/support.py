"""Shared test helpers for querying a data directory with DuckDB, comparing tables and building test data."""

import csv
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cellarflow.sources import schemas

TABLES = {
    "shop_lines": schemas.SHOP_LINES,
    "wine_reviews": schemas.REVIEWS,
    "wine_ratings": schemas.RATINGS,
    "personas": schemas.PERSONAS,
    "rating_feed": schemas.RATING_FEED,
    "review_changes": schemas.REVIEW_CHANGES,
    "stop_words": schemas.STOP_WORDS,
}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class QueryResult(NamedTuple):
    table: DataFrame
    rows: pa.Table


def run_all(
    spark: SparkSession, queries: Mapping[str, Callable], data_dir: str
) -> dict[str, Future[QueryResult]]:
    """Run queries concurrently, since planning dominates on tiny tables. Exceptions are captured in the futures."""

    def run_query(query: Callable) -> QueryResult:
        table = query(spark, data_dir)
        return QueryResult(table, table.toArrow())

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, query) for name, query in queries.items()}


def run_sql(
    data_dir: str, statement: str, **extra_tables: DataFrame | pa.Table
) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir`` and any tables passed by keyword."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLES:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        for name, table in extra_tables.items():
            connection.register(name, as_arrow(table))
        return connection.sql(statement).to_arrow_table()


def as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows in a deterministic order, using floating-point columns as the last sort keys."""
    table = as_arrow(table)
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual = as_arrow(actual)
    expected = as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b and type(a) is type(b)

    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_count_near_mean(count: float, mean: float, variance: float) -> None:
    """Assert that a random count is within five standard deviations of its mean, plus a margin of five."""
    assert (
        abs(count - mean) <= 5 * math.sqrt(variance) + 5
    ), f"{count} is far from {mean}"


def write_records(
    path: Path, records: Iterable[Sequence], encoding: str = "utf-8", **dialect: str
) -> None:
    """Write a CSV file without Spark."""
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, **{"lineterminator": "\n", **dialect}).writerows(records)


def read_records(directory: Path) -> list[dict[str, str]]:
    """Read the records from a directory's CSV files in filename order, without Spark."""
    records = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


@contextmanager
def stored_tables(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture every DataFrame that is checkpointed or written as Parquet, since the final plan omits their lineage."""
    stored_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(table: DataFrame) -> DataFrame:
        stored_dfs.append(table)
        return original_checkpoint(table)

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        stored_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", checkpoint_spy)
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield stored_dfs


def plan_of(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def get_shuffles(table: DataFrame) -> list[tuple[set[str], int]]:
    """Return the columns and rows written (once executed) for each shuffle in the plan, excluding cached inputs."""
    shuffles = []
    stack = [table._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "Exchange":
            shuffles.append(
                (
                    set(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffles


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
