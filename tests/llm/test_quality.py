"""The low-quality texts in this file are synthetic test data."""

import random

from cellarflow.llm import queries
from cellarflow.llm.quality import QualityRule, assess_quality, drop_low_quality
from tests.llm import plain
from tests.llm.support import load, write_corpus

DOCS_SCHEMA = "doc_id long, text string"


def make_prose(n_words, pattern="the word{}", separator=" "):
    return separator.join(
        pattern.format(i) for i in range(n_words // len(pattern.split()))
    )


def test_report_matches_reference_counts_on_sample_and_fuzzed_texts(
    spark, sample_dir, tmp_path
):
    rng, fragments = random.Random(1), [
        *["a "] * 3,
        "b ",
        "b\n",
        "\n",
        "\r\n",
        "\t",
        "#|",
        "😀",
        "\xa0",
        "\x85",
        "\x0b",
    ]
    texts = load(sample_dir, "documents")["text"].to_pylist() + [
        None,
        "",
        " \n ",
        "a a a a a",
        "a a a a a a",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(1500)
    ]
    texts += [
        "same line\n" * 100_000,
        make_prose(300_000) + " the word7 the word8 the",
        "x" * 1_000_000,
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[(i, text, None, None, None) for i, text in enumerate(texts)],
    )
    for text, row in zip(
        texts, sorted(queries.quality_report(spark, data_dir).collect()), strict=True
    ):
        assert row[1:6] == plain.compute_text_counts(text)
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert row.kept == (row.broken_rules == "") and not (
            row.kept and row.base_failed
        )


def test_each_rule_flags_only_its_target_violation(table):
    repeated_phrase = " one two three four five"
    expected = {
        make_prose(10): [],
        make_prose(8) + " nine": ["length"],
        repeated_phrase + " " + make_prose(40) + repeated_phrase: [],
        repeated_phrase + " " + make_prose(38) + repeated_phrase: ["repeated_words"],
        make_prose(60, "the " + "w" * 30 + "{}"): ["word_length"],
        make_prose(60, "the word{}#"): ["symbols"],
        make_prose(60, "the 1000{}"): ["letters"],
        make_prose(60, "word{}"): ["stop_words"],
        make_prose(40, "word{}"): [],
        make_prose(200) + "\nMenu" * 5: ["repeated_lines"],
        make_prose(60, "- The word{}", "\n"): ["bullet_lines"],
        make_prose(60, "the word{}…", " \n"): ["unfinished_lines"],
    }
    assessed = assess_quality(table(DOCS_SCHEMA, *enumerate(expected)))
    assert {row.text: row.broken_rules for row in assessed.collect()} == expected


def test_supports_custom_rules_and_stop_words(table):
    docs = table(DOCS_SCHEMA, (1, "Ja nee ja"), (2, "misschien wel ja"), (3, None))
    rules = [QualityRule("dutch", "n_stop_words", "n_words", at_least=0.5)]
    assert [row.doc_id for row in drop_low_quality(docs, rules, ["JA"]).collect()] == [
        1,
        3,
    ]
    assert drop_low_quality(docs, [], []).count() == 3


def test_rules_agree_with_quality_labels(spark, larger_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in load(larger_dir, "labels").to_pylist()
    }
    rows = [
        row
        for row in queries.quality_report(spark, larger_dir).collect()
        if not row.base_failed
    ]
    good_passed, bad_passed = (
        [row.kept for row in rows if labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert sum(good_passed) >= 0.97 * len(good_passed) and sum(bad_passed) <= 0.5 * len(
        bad_passed
    )


def test_preserves_duplicate_rows_and_overwrites_colliding_columns(table):
    docs = table(
        f"{DOCS_SCHEMA}, KEPT int, row int, verdict int, `a.b` int",
        *[(None, make_prose(10), 1, 2, None, 4)] * 2,
    )
    assessed = assess_quality(docs)
    assert assessed.columns[:6] == ["doc_id", "text", "row", "verdict", "a.b", "kept"]
    assert [(*row[2:6], row.n_words) for row in assessed.collect()] == [
        (2, None, 4, True, 10)
    ] * 2
    assert (
        drop_low_quality(docs).collect() == docs.collect()
        and assess_quality(table(DOCS_SCHEMA)).isEmpty()
    )


def test_report_plan_is_projection_with_single_split(spark, sample_dir, capsys):
    queries.quality_report(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("split(") == 1 and "struct<doc_id:bigint,text:string>" in plan
    assert not any(operator in plan for operator in ("Exchange", "Python", "Generate"))
