"""Test parallel file reads. The edge-case strings and malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest

from cellarflow.cli import main
from tests.support import settings

REVIEW_HEADER = ["", "title", "variety", "country", "price", "points", "description"]
# In UTF-16, the last seven fragments contain the bytes of a line ending or quote across a character boundary.
CSV_FRAGMENTS = [
    "\n",
    "\r\n",
    "\r",
    '"',
    '""',
    ",",
    ";",
    " ",
    "\\",
    "#",
    "a",
    "é",
    "🍷",
    "\ufeff",
]
CSV_FRAGMENTS += [
    "a\uffff",
    "\ufdd0",
    "\ufdd0\ufdd2",
    "ക一",
    "一ക",
    "ਕ一",
    "一ਕ",
    "ਊĀ",
    "∀∀",
    "ਢ∀",
]


def override_split_size(spark, n_bytes):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(n_bytes),
            "spark.sql.files.openCostInBytes": "0",
        },
    )


def count_splits(intermediate_dfs):
    return intermediate_dfs[0].select("file", "start").distinct().count()


def test_import_csv_infers_types_ignoring_null_markers_and_deduplicates_column_names(
    spark, tmp_path
):
    source_path, inferred_path, declared_path = (
        str(tmp_path / name) for name in ("a.csv", "inferred", "declared")
    )
    (tmp_path / "a.csv").write_bytes(
        ";price;Price;price_3\r1;NA;€5;-99\r2;2.5;n/a;7\r".encode("cp1252")
    )
    options = ["--separator", ";", "--encoding", "windows-1252", "--cr"]
    main(["import-csv", source_path, inferred_path, *options], spark)
    inferred_df = spark.read.parquet(inferred_path)
    assert inferred_df.dtypes == [
        ("_1", "int"),
        ("price", "double"),
        ("Price_3_3", "string"),
        ("price_3", "int"),
    ]
    assert sorted(inferred_df.collect()) == [(1, None, "€5", -99), (2, 2.5, None, 7)]

    (tmp_path / "a.csv").write_text("name,stock\nNA,-99\n")
    main(
        [
            "import-csv",
            source_path,
            declared_path,
            "--schema",
            "name string, stock int",
            "--missing=-99",
        ],
        spark,
    )
    assert spark.read.parquet(declared_path).collect() == [("NA", None)]


def test_audit_csv_reports_all_errors_per_record(spark, tmp_path):
    lines = [
        b"a,b",
        b'1,"x,\n""y"',
        b"1,2,3",
        b"1",
        b'5" tall,2',
        b'"x"y,2,\xff',
        b"",
        b'\xef\xbb\xbf"a",b',
        b",",
    ]
    (tmp_path / "a.csv").write_bytes(b"\r\n".join(lines))
    main(["audit-csv", str(tmp_path / "a.csv"), str(tmp_path / "faults")], spark)
    assert sorted(spark.read.parquet(str(tmp_path / "faults")).collect()) == [
        (2, 3, "extra_fields", "1,2,3"),
        (3, 1, "missing_fields", "1"),
        (4, 2, "stray_quote", '5" tall,2'),
        (5, 3, "extra_fields,stray_quote,undecodable", '"x"y,2,\ufffd'),
        (6, 2, "stray_quote,repeated_header", '\ufeff"a",b'),
    ]
