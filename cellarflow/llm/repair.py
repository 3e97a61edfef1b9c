"""Repair conversations with the minimum-cost edits that make their roles alternate.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
This defines a four-state automaton, and the optimal edits are the minimum-cost path through it,
found by the survivor-coalescence decoder in ``viterbi``. Built-in Spark functions detect faults and
apply edits; the Python UDFs receive one symbol per turn and never the text.

Very long conversations are split into parts that are repaired in separate tasks. Each part is first reduced
to the transition costs between its entry and exit states, which are decoded to resolve the boundary states.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cellarflow.functions.labels import case_when
from cellarflow.llm.conversations import (
    CHUNK_SIZE,
    assign_turn_positions,
    split_by_length,
)
from cellarflow.llm.spans import let
from cellarflow.llm.viterbi import Transition, Step, compose_steps, decode
from cellarflow.workspace import stage

FAULT_TYPES = ("blank", "duplicate", "truncated")

_START, _BRIEFED, _ASKED, _ANSWERED = _STATES = range(4)
_STATE_AFTER = {"s": _BRIEFED, "u": _ASKED, "a": _ANSWERED}
_ROLE_BEFORE = {_ASKED: "user", _ANSWERED: "assistant"}
_VALID_ROLE_PAIRS = ("su", "ua", "au")
# A turn is encoded as its role's initial (_OTHER_ROLE for unknown roles), in uppercase if the turn is truncated.
_OTHER_ROLE, _UNUSABLE, _END = "o", "x", "$"
_SYMBOLS = "suaoSUAOx$"
_TRANSITIONS_SCHEMA = "array<struct<source: int, target: int, cost: long, label: int>>"
_PLAN_CACHE_SIZE = 4096


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation. Keeping a turn is free, but retaining a ``truncated`` one adds a penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    @property
    def lead(self) -> int:
        """The maximum cost advantage of one state over another: two inserts plus deleting a system turn."""
        return 2 * self.insert + self.delete

    def step(self, symbol: str) -> Step:
        """Return the cheapest transition per state pair that consumes ``symbol``: inserts, then the turn's own edit."""
        best = {}
        for transition in sorted(
            transition
            for source in _STATES
            for transition in self._moves(source, symbol)
        ):
            best.setdefault((transition.source, transition.target), transition)
        return list(best.values())

    def _moves(self, source: int, symbol: str) -> Iterator[Transition]:
        state, initial = source, symbol.lower()
        for inserts in ("", "I", "II"):
            cost = self.insert * len(inserts)
            expected_role = "a" if state == _ASKED else "u"
            if symbol != _END:
                yield Transition(source, state, cost + self.delete, f"{inserts}D")
            elif state in (_START, _ANSWERED):
                yield Transition(source, _ANSWERED, cost, inserts)
            if symbol not in (_END, _UNUSABLE):
                cost += self.truncated * symbol.isupper()
                yield Transition(
                    source,
                    _STATE_AFTER[expected_role],
                    cost + self.rerole,
                    f"{inserts}R",
                )
                if initial == expected_role or (initial == "s" and state == _START):
                    yield Transition(source, _STATE_AFTER[initial], cost, f"{inserts}K")
            state = _STATE_AFTER[expected_role]


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_size: int = CHUNK_SIZE
) -> DataFrame:
    """Diagnose and repair a table of (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per conversation, or ``n_parts`` rows indexed by ``part`` if it has more than
    ``part_size`` turns. To combine parts, sum their counts and concatenate their audits and turns in order.

    * ``blank``, ``duplicate`` and ``truncated`` count turns by their first matching fault: whitespace
      only, the same role and text as an earlier turn, or no trailing ``.``, ``!`` or ``?``.
    * ``gaps`` counts missing turn numbers, and is null on overflow. ``illegal`` counts invalid
      role transitions between adjacent turns. Roles are identified by their first letter.
    * ``audit`` is the minimum-cost edit script: Keep, Rerole, Delete (required for blank and duplicate
      turns) and Insert an empty turn. Ties are broken lexicographically. ``cost`` is the script's
      total cost, and ``turns`` holds the (role, text) pairs of the repaired conversation.

    Turns are ordered by number (nulls first), then by role and text, so a repeated row counts as a duplicate.
    A null text is treated as blank and a null role as unknown. Rows with a null ``conv_id`` are dropped.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").cast("long"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    steps = {symbol: costs.step(symbol) for symbol in _SYMBOLS}
    max_cost_gap = costs.lead
    short_convs, long_convs = split_by_length(turns, part_size)
    parts = _with_default_boundary_states(
        _diagnose(_group_by_conversation(short_convs))
    )
    if long_convs is not None:
        long_parts = stage(
            _diagnose(
                _group_by_chunk(
                    assign_turn_positions(
                        long_convs, ["turn", "role", "text"], part_size
                    ),
                    part_size,
                )
            )
        )
        transitions = _make_arrow_udf(
            lambda symbols: compose_steps(
                [steps[symbol] for symbol in symbols], max_cost_gap
            ),
            _TRANSITIONS_SCHEMA,
        )("symbols")
        boundary_states = _resolve_boundary_states(
            long_parts.select("conv_id", "part", transitions.alias("moves")),
            max(part_size, 2),
            max_cost_gap,
        )
        parts = parts.unionByName(long_parts.join(boundary_states, ["conv_id", "part"]))
    return _apply_edits(parts, steps, max_cost_gap)


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("said")


def _group_by_conversation(turns: DataFrame) -> DataFrame:
    """Aggregate to one row per conversation, with sorted turns in ``said`` and duplicate flags in ``repeats``."""

    def flag_duplicates(contents: Column) -> Column:
        return F.transform(
            contents, lambda content, i: F.array_position(contents, content) <= i
        )

    contents = F.transform("said", lambda turn: F.struct(turn["role"], turn["text"]))
    single_part_cols = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    null_turn = F.lit(None).cast("struct<turn: long, role: string>")
    grouped = turns.groupBy("conv_id").agg(_collect_sorted_turns())
    return grouped.withColumns(
        {
            **single_part_cols,
            "repeats": let(contents, flag_duplicates),
            "before": null_turn,
        }
    )


def _group_by_chunk(indexed_turns: DataFrame, part_size: int) -> DataFrame:
    """Aggregate to one row per part, with the preceding turn in ``before``. Cross-part checks do not shuffle text."""
    part_keys = ["conv_id", "part"]
    position = F.col("position")
    first_occurrences = (
        indexed_turns.groupBy("conv_id", "role", F.unhex(F.sha2("text", 256)))
        .agg(F.min("part").alias("part"), F.min(position).alias("position"))
        .groupBy(*part_keys)
        .agg(F.collect_list(position % part_size).alias("firsts"))
    )
    previous_turns = indexed_turns.where((position + 1) % part_size == 0).select(
        "conv_id",
        (F.col("part") + 1).alias("part"),
        F.struct("turn", "role").alias("before"),
    )
    duplicate_flags = F.transform(
        "said", lambda _, i: ~F.coalesce(F.array_contains("firsts", i), F.lit(False))
    )
    grouped = indexed_turns.groupBy(*part_keys).agg(
        _collect_sorted_turns(), F.max("n_parts").alias("n_parts")
    )
    return (
        grouped.join(first_occurrences, part_keys, "left")
        .join(previous_turns, part_keys, "left")
        .withColumn("repeats", duplicate_flags)
    )


def _diagnose(parts: DataFrame) -> DataFrame:
    """Count each part's faults and encode its turns as ``symbols`` for the decoder."""

    def classify_fault(turn: Column, is_duplicate: Column) -> Column:
        is_blank = ~turn["text"].rlike(r"[^\x20\x09-\x0D]")
        is_truncated = ~turn["text"].rlike(r"[.!?][\x20\x09-\x0D]*+\z")
        return case_when(
            zip([is_blank, is_duplicate, is_truncated], FAULT_TYPES, strict=True), ""
        )

    def encode_turn(turn: Column, fault: Column) -> Column:
        initial = turn["role"].substr(1, 1)
        symbol = F.when(initial.isin(*_STATE_AFTER), initial).otherwise(_OTHER_ROLE)
        return (
            F.when(fault == "", symbol)
            .when(fault == "truncated", F.upper(symbol))
            .otherwise(_UNUSABLE)
        )

    def count_faults(fault_type: str) -> Column:
        return (
            F.size(F.filter("faults", lambda fault: fault == fault_type))
            .cast("long")
            .alias(fault_type)
        )

    def prepend_previous(field: str) -> Column:
        return F.array_compact(
            F.array_prepend(F.col("said")[field], F.col("before")[field])
        )

    def count_gaps(turn_numbers: Column) -> Column:
        turn_range = F.try_subtract(
            F.array_max(turn_numbers), F.array_min(turn_numbers)
        )
        return F.when(
            F.size(turn_numbers) > 0,
            turn_range - (F.size(F.array_distinct(turn_numbers)) - 1),
        ).otherwise(0)

    def count_illegal_transitions(roles: Column) -> Column:
        def is_illegal(role: Column, i: Column) -> Column:
            return ~F.concat(F.get(roles, i - 1).substr(1, 1), role.substr(1, 1)).isin(
                *_VALID_ROLE_PAIRS
            )

        return F.size(F.filter(roles, is_illegal)).cast("long")

    end_symbol = F.when(F.col("part") == F.col("n_parts") - 1, _END)
    return parts.withColumn(
        "faults", F.zip_with("said", "repeats", classify_fault)
    ).select(
        "conv_id",
        "part",
        "n_parts",
        let(prepend_previous("turn"), count_gaps).alias("gaps"),
        *map(count_faults, FAULT_TYPES),
        let(prepend_previous("role"), count_illegal_transitions).alias("illegal"),
        "said",
        F.concat_ws("", F.zip_with("said", "faults", encode_turn), end_symbol).alias(
            "symbols"
        ),
    )


def _with_default_boundary_states(parts: DataFrame) -> DataFrame:
    return parts.withColumns({"source": F.lit(_START), "target": F.lit(_ANSWERED)})


def _resolve_boundary_states(
    part_transitions: DataFrame, fan_in: int, max_cost_gap: int
) -> DataFrame:
    """Return the ``source`` and ``target`` state of each part on its conversation's minimum-cost path.

    Groups of ``fan_in`` consecutive parts are decoded between their own boundary states, which are resolved recursively.
    """

    def to_steps(parts: list[list[dict]]) -> list[Step]:
        return [
            [Transition(**transition) for transition in transitions]
            for transitions in parts
        ]

    sorted_steps = F.sort_array(F.collect_list(F.struct("part", "moves")))[
        "moves"
    ].alias("steps")
    groups = stage(
        part_transitions.groupBy(
            "conv_id", F.expr(f"part div {fan_in}").alias("run")
        ).agg(sorted_steps)
    )
    groups = groups.withColumnRenamed("run", "part")
    if groups.where("part > 0").isEmpty():
        groups = _with_default_boundary_states(groups)
    else:
        transitions = _make_arrow_udf(
            lambda parts: compose_steps(to_steps(parts), max_cost_gap),
            _TRANSITIONS_SCHEMA,
        )("steps").alias("moves")
        groups = groups.join(
            _resolve_boundary_states(
                groups.select("conv_id", "part", transitions), fan_in, max_cost_gap
            ),
            ["conv_id", "part"],
        )
    decode_udf = _make_arrow_udf(
        lambda parts, source, target: list(
            decode(to_steps(parts), source, target, max_cost_gap)
        ),
        _TRANSITIONS_SCHEMA,
    )
    best_path = groups.select(
        "conv_id",
        "part",
        F.posexplode(decode_udf("steps", "source", "target")).alias("at", "move"),
    )
    return stage(
        best_path.selectExpr(
            "conv_id", f"part * {fan_in} + at AS part", "move.source", "move.target"
        )
    )


def _apply_edits(
    parts: DataFrame, steps: dict[str, Step], max_cost_gap: int
) -> DataFrame:
    """Decode each part between its boundary states, and apply the edits to its turns."""

    def plan_edits(
        symbols: str, source: int, target: int
    ) -> tuple[int, str, list[tuple[int | None, str | None]]]:
        """Return the cost, the edit script, and each output turn's original index and new role, where applicable."""
        cost, edits, repaired = 0, [], []
        for i, transition in enumerate(
            decode(map(steps.get, symbols), source, target, max_cost_gap)
        ):
            cost = cost + transition.cost
            state = transition.source
            edits.append(transition.label)
            for _ in range(transition.label.count("I")):
                state = _ANSWERED if state == _ASKED else _ASKED
                repaired.append((None, _ROLE_BEFORE[state]))
            if transition.label.endswith(("K", "R")):
                repaired.append(
                    (
                        i,
                        (
                            _ROLE_BEFORE[transition.target]
                            if transition.label.endswith("R")
                            else None
                        ),
                    )
                )
        return cost, "".join(edits), repaired

    def build_turn(edit: Column) -> Column:
        original = F.get("said", edit["at"])
        role = F.coalesce(edit["role"], original["role"])
        text = F.coalesce(original["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    plan_schema = (
        "struct<cost: long, audit: string, made: array<struct<at: int, role: string>>>"
    )
    decoded = _make_arrow_udf(plan_edits, plan_schema, _PLAN_CACHE_SIZE)(
        "symbols", "source", "target"
    )
    # As a plain column, the UDF call could be collapsed with the lambdas that build its input, which Spark fails to run.
    planned = parts.select("*", F.inline(F.array(decoded)))
    repaired = F.transform("made", build_turn).alias("turns")
    return planned.select(
        "conv_id",
        "part",
        "n_parts",
        "gaps",
        *FAULT_TYPES,
        "illegal",
        "cost",
        "audit",
        repaired,
    )


def _make_arrow_udf(
    func: Callable, return_type: str, cache_size: int = 0
) -> Callable[..., Column]:
    """Wrap a row-wise function of small values as an Arrow UDF, with an optional per-task LRU cache."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def decoder(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_func = lru_cache(cache_size)(func)
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.flatten()), strict=True)
            yield pa.array([cached_func(*row) for row in rows], arrow_type)

    return lambda *columns: decoder(F.struct(*columns))
