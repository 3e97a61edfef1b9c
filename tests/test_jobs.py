"""End-to-end job tests, run through the CLI."""

import logging
from pathlib import Path

import pandas as pd
import pytest

from cellarflow import cli
from cellarflow.jobs import refresh
from cellarflow.plans.sql import build_statement
from cellarflow.streaming.catalogs import open_bridge_table
from tests import odd_tables
from tests.support import read_records, write_records


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory of raw files, generated ratings, preprocessed output and loaded input tables."""
    root = tmp_path_factory.mktemp("jobs")
    tables = odd_tables.build_tables()
    shop_rows = [["listing", ""], *([packed, ""] for _, packed in tables["shop_lines"])]
    write_records(
        root / "shop.csv",
        shop_rows,
        encoding="utf-16",
        delimiter=";",
        lineterminator="\r\n",
    )
    write_records(
        root / "reviews.csv",
        [
            ["", "title", "variety", "country", "price", "points", "description"],
            *tables["wine_reviews"],
        ],
    )
    (root / "stop.txt").write_text("the\nand\n")
    raw_paths = [f"{root}/{name}" for name in ("shop.csv", "reviews.csv", "ratings")]
    stop_words_option = f"--stop-words={root}/stop.txt"
    cli.main(
        [
            "create-ratings",
            raw_paths[0],
            raw_paths[2],
            "--users",
            "25",
            "--quota-factor",
            "0.02",
        ],
        spark,
    )
    cli.main(["preprocess", *raw_paths, f"{root}/prepared", stop_words_option], spark)
    cli.main(["load", *raw_paths, f"{root}/tables", stop_words_option], spark)
    return root


def test_generated_ratings_are_sorted_by_user_with_one_persona_per_user(folder):
    ratings = pd.DataFrame(read_records(folder / "ratings"))
    user_numbers = ratings.user_id.str.removeprefix("user_").astype(int)
    assert list(ratings.columns[:3]) == ["user_id", "item_id", "rating"]
    assert user_numbers.is_monotonic_increasing and set(user_numbers) == set(
        range(1, 26)
    )
    assert len(ratings.drop(columns=["item_id", "rating"]).drop_duplicates()) == 25
    assert set(ratings.rating) <= set("12345")


def test_query_and_recommend_commands(spark, folder, tmp_path, capsys):
    cli.main(
        [
            "query",
            "build_variety_bridge",
            f"{folder}/tables",
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    assert "Merlot" in capsys.readouterr().out and "Merlot" in set(
        pd.read_parquet(tmp_path).variety
    )
    cli.main(
        [
            "recommend",
            f"{folder}/tables",
            "--user",
            "visitor",
            "--color",
            "White Wine",
            "-n",
            "2",
        ],
        spark,
    )
    assert capsys.readouterr().out.count("visitor") == 2
