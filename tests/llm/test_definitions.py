"""Tests that compare queries with their reference SQL definitions. The added rows are synthetic."""

import random

from cellarflow.llm import queries
from cellarflow.llm.quality import RULES
from tests.llm.support import load, write_corpus
from tests.support import assert_same_rows, run_sql


def run_sql_definition(query_name, data_dir):
    tables = {table: load(data_dir, table) for table in ("documents", "conversations")}
    return run_sql(data_dir, queries.definition(query_name), **tables)


def write_text_corpus(data_dir, texts):
    return write_corpus(
        data_dir,
        documents=[
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
        ],
    )


def test_quality_report_matches_sql(spark, larger_dir, tmp_path):
    rng, fragments = random.Random(4), [
        "the ",
        "Für ",
        "word ",
        "\n- ",
        "…\n",
        "12 ",
        "#",
        "w" * 40,
        "\x0b",
        "\n",
    ]
    texts = load(larger_dir, "documents")["text"].to_pylist() + [None, "", "\n"]
    texts += [
        "".join(rng.choices(rng.sample(fragments, 3), k=rng.randrange(200)))
        for _ in range(500)
    ]
    data_dir = write_text_corpus(tmp_path, texts)
    expected = run_sql_definition("quality_report", data_dir)
    assert_same_rows(queries.quality_report(spark, data_dir), expected)
    assert set(",".join(expected["broken_rules"].to_pylist()).split(",")) == {
        "",
        *(rule.name for rule in RULES),
    }


def test_spelling_variants_match_sql(spark, larger_dir, tmp_path):
    rng = random.Random(5)
    texts = load(larger_dir, "documents")["text"].to_pylist() + [None, ""]
    words = ("".join(rng.choices("abÉ", k=rng.randint(6, 8))) for _ in range(1500))
    data_dir = write_text_corpus(
        tmp_path,
        texts + [f"{word} " * rng.choice([1, 2, 2, 20, 20, 200]) for word in words],
    )
    expected = run_sql_definition("spelling_variants", data_dir)
    assert_same_rows(queries.spelling_variants(spark, data_dir), expected)
    assert any(
        row["root"] not in (row["word"], row["form"]) for row in expected.to_pylist()
    )


def test_repaired_conversations_match_sql(spark, sample_dir, tmp_path):
    rng = random.Random(6)
    rows = [
        tuple(row.values()) for row in load(sample_dir, "conversations").to_pylist()
    ]
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = ["A.", "B!", "C? ", "D.", "cut", " ", None]
    rows += [
        (-rng.randrange(600), *map(rng.choice, ([None, *range(9)], roles, texts)))
        for _ in range(3000)
    ]
    data_dir = write_corpus(tmp_path, conversations=rows)
    actual = queries.repaired_conversations(spark, data_dir).drop("part", "n_parts")
    assert_same_rows(actual, run_sql_definition("repaired_conversations", data_dir))
