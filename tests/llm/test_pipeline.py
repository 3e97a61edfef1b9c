"""The edge-case documents in this file, including the email address, are synthetic test data."""

import inspect
import re

import pytest

import corpus_pipeline
from cellarflow.llm import queries
from cellarflow.llm.tables import SCHEMAS, read_table
from cellarflow.workspace import stage
from tests.llm.support import load, write_corpus
from tests.support import run_all


def collect_stage_outputs(spark, docs, data_dir):
    outputs = {"input": docs.collect()}
    input_dtypes = docs.dtypes
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, data_dir))
        outputs[name] = docs.collect()
    return outputs


def test_all_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, table, tmp_path
):
    long_text = " ".join(f"w{i}" for i in range(40_000)) + " someone@mail.example"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, long_text),
        (None, "no id at all"),
    ]
    extra_cols = "score int, fingerprint int, label int, spans int, leaf int, tokens int, length int"
    docs = table(
        f"{SCHEMAS['documents']}, {extra_cols}",
        *((*row, None, None, None, *range(7)) for row in rows),
    )
    outputs = collect_stage_outputs(
        spark, docs, write_corpus(tmp_path, labels=[(1, None, None), (3, 1, 0)])
    )
    assert len(outputs["toxicity"]) == len(rows)
    assert {row.doc_id: row.n_chars for row in outputs["personal_data"]} == {
        1: None,
        3: len(long_text) - 13,
        None: 12,
    }
    assert [row.text[-7:] for row in outputs["mixing"] if row.doc_id] == ["[EMAIL]"]
    assert all(row[5:] == tuple(range(7)) for row in outputs["mixing"])
    pieces = [piece for piece in outputs["packing"] if piece.doc_id == 3]
    assert sum(piece.length for piece in pieces) == pieces[0].doc_tokens > 40_000


def test_all_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    functions = dict(inspect.getmembers(queries, inspect.isfunction))
    query_fns = {
        name: query
        for name, query in functions.items()
        if "data_dir" in inspect.signature(query).parameters
    }
    outcomes = run_all(
        spark, {"pipeline": corpus_pipeline.run, **query_fns}, write_corpus(tmp_path)
    )
    assert [outcome.result().rows.num_rows for outcome in outcomes.values()] == [0] * 14


def test_cli_passes_prior_to_first_stage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    data_dir = write_corpus(tmp_path, documents=[(1, "some words", None, None, None)])
    for options, expected_count in ([], 1), (["--prior", "0.9"], 0):
        corpus_pipeline.main(
            [data_dir, str(tmp_path / str(expected_count)), *options], spark
        )
        assert (
            spark.read.parquet(str(tmp_path / str(expected_count))).count()
            == expected_count
        )
