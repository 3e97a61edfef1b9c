"""All chat turns in this file, including the malformed ones, are synthetic test data."""

import random
import re
from collections import defaultdict
from itertools import product

import pytest

from cellarflow.llm.repair import EditCosts, repair_conversations
from cellarflow.llm.viterbi import SurvivorPaths, decode
from tests.llm import plain
from tests.support import plan_of, get_shuffles

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "user", "assistant", "assistant", "system", "tool", "agent", "", None]


def make_random_turns(rng, conv_id, n):
    def make_text():
        endings = [".", "?\t", "!", ".", "", "…"]
        return rng.choice(
            [None, " \n", "again.", *(f"{rng.random()}{ending}" for ending in endings)]
        )

    return [
        (
            conv_id,
            rng.choice([None, *[rng.randrange(2 * n)] * 9]),
            rng.choice(ROLES),
            make_text(),
        )
        for _ in range(n)
    ]


def assert_repair_matches_reference(parts, rows):
    turns_by_conv, actual = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn, role or "", text or ""))
    for conv_id, _, _, *values in sorted(parts.collect()):
        actual[conv_id] = (
            tuple(a + b for a, b in zip(actual[conv_id], values))
            if conv_id in actual
            else tuple(values)
        )
    assert actual == {
        conv_id: plain.repair(turns) for conv_id, turns in turns_by_conv.items()
    }


def test_reference_repair_matches_brute_force():
    rng = random.Random(1)
    edit_costs = {"K": 0, "R": 3, "I": 3, "D": 4}
    for _ in range(60):
        messages = [
            (role or "", text or "")
            for _, _, role, text in make_random_turns(rng, 0, rng.randint(1, 3))
        ]
        faults, valid_audits = plain.find_faults(messages), []
        choices = [
            "D" if fault in ("blank", "duplicate") else "DKR" for fault in faults
        ]
        for edits, inserts in product(
            product(*choices), product(["", "I", "II"], repeat=len(messages) + 1)
        ):
            audit = "".join(map("".join, zip(inserts, [*edits, ""], strict=True)))
            if re.fullmatch(
                "(s?(ua)+)?",
                "".join(
                    role[:1] or "?"
                    for role, _ in plain.apply_audit_edits(messages, audit)
                ),
            ):
                n_truncated = sum(
                    fault == "truncated" and edit != "D"
                    for fault, edit in zip(faults, edits, strict=True)
                )
                valid_audits.append(
                    (sum(map(edit_costs.get, audit)) + 3 * n_truncated, audit)
                )
        assert plain.find_min_cost_audit(messages, faults) == min(valid_audits)


def test_repair_matches_hand_computed_example(table):
    messages = [
        ("system", "Be brief."),
        *[("user", "Hi?")] * 2,
        ("user", "Hello"),
        ("tool", " "),
        ("user", "So?"),
    ]
    rows = [(7, 2 * i, *message) for i, message in enumerate(messages)]
    expected_turns = [("system", "Be brief."), ("user", "Hi?"), ("assistant", "So?")]
    assert repair_conversations(table(TURNS_SCHEMA, *rows)).collect() == [
        (7, 0, 1, 5, 1, 1, 1, 4, 15, "KKDDDR", expected_turns)
    ]
    assert (
        repair_conversations(
            table(TURNS_SCHEMA, *rows), EditCosts(insert=1, truncated=0)
        )
        .first()
        .audit
        == "KKDIKDIKI"
    )


@pytest.mark.parametrize("part_size", [1024, 3])
def test_repair_matches_reference_on_random_conversations(
    table, no_broadcast, part_size
):
    rng = random.Random(2)
    rows = [
        row
        for conv_id in range(400)
        for row in make_random_turns(rng, conv_id, rng.choice([1, 2, 3, 4, 6, 9, 25]))
    ]
    rows += rows[::17]
    assert_repair_matches_reference(
        repair_conversations(table(TURNS_SCHEMA, *rows), part_size=part_size), rows
    )


def test_large_conversations_are_repaired_in_bounded_parts(table):
    rows = (
        make_random_turns(random.Random(3), 1, 3000)
        + [(2, None, "user", "Same.")] * 1000
    )
    rows += [(3, 5, "user", f"{i}.") for i in range(2001)] + [
        (4, 0, "user", "long " * 200_000 + ".")
    ]
    parts = repair_conversations(table(TURNS_SCHEMA, *rows), part_size=200)
    assert_repair_matches_reference(parts, rows)
    assert max(len(part.audit.replace("I", "")) for part in parts.collect()) == 200


def test_survivor_paths_merge_and_emit_edits_incrementally():
    steps = {symbol: EditCosts().step(symbol) for symbol in "uaUAx"}
    rng = random.Random(4)
    survivors = SurvivorPaths(0, EditCosts().lead)
    n_emitted = 0
    max_nodes = 0
    for i in range(20_000):
        n_emitted += len(
            survivors.advance(steps[rng.choice(["ua"[i % 2]] * 12 + list(steps))])
        )
        max_nodes = max(max_nodes, survivors.n_nodes)
    assert n_emitted > 19_900 and max_nodes < 200


def test_tie_break_uses_edit_thousands_of_turns_earlier():
    steps = [EditCosts().step(symbol) for symbol in "u$"]
    audit = "".join(
        transition.label
        for transition in decode([steps[0]] * 3001 + steps[1:], 0, 3, EditCosts().lead)
    )
    assert audit == "KI" + "KR" * 1500


def test_handles_edge_case_rows_and_column_name_collisions(table):
    rows = [
        (None, 0, "user", "Lost."),
        (1, None, None, None),
        (2, -(2**63), "u", "A."),
        (2, 2**63 - 1, "a", "B."),
    ]
    turns = table(
        f"{TURNS_SCHEMA}, part int, said int, cost int",
        *((*row, 1, None, 3) for row in rows),
    )
    assert sorted(repair_conversations(turns).collect()) == [
        (1, 0, 1, 0, 1, 0, 0, 0, 4, "D", []),
        (2, 0, 1, None, 0, 0, 0, 0, 0, "KK", [("u", "A."), ("a", "B.")]),
    ]
    assert repair_conversations(table(TURNS_SCHEMA)).isEmpty()


def test_small_conversations_are_shuffled_once_and_decoded_once(table):
    repaired = repair_conversations(
        table(TURNS_SCHEMA, *make_random_turns(random.Random(5), 1, 5))
    )
    assert (
        len(get_shuffles(repaired)) == 1
        and plan_of(repaired).count("ArrowEvalPython") == 1
    )


def test_result_supports_filtering_and_aggregation(table):
    rows = [(1, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 1, "assistant", "Yes?")]
    repaired = repair_conversations(table(TURNS_SCHEMA, *rows))
    assert repaired.selectExpr("sum(cost)", "sum(size(turns))").collect() == [(3, 4)]
    assert repaired.filter("cost > 0").select("audit").collect() == [("KI",)]
