"""Convert chat logs to training text, dropping snapshots that are prefixes of a longer conversation.

Chat services often log the full history with every request. A rolling hash identifies every prefix
of every conversation, and an anti-join removes conversations that are a proper prefix of another.
Only built-in Spark functions are used, and the text is shuffled once, for rendering.
"""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.conversations import (
    CHUNK_SIZE,
    assign_turn_positions,
    split_by_length,
)
from cellarflow.llm.spans import accumulate
from cellarflow.operators.joins import fits_broadcast
from cellarflow.operators.ranking import with_running_total
from cellarflow.workspace import stage

_NULL_TURN_SENTINEL = 2**63 - 1
_DIGEST_BYTES = 12
_HASH_TYPE = "decimal(38)"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role to train on.

    ``reserved`` lists the special tokens to escape so that input text cannot inject them.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def escape(self, text: Column) -> Column:
        """Escape each reserved token by inserting a backslash after its first character."""
        for token in self.reserved:
            text = F.replace(text, F.lit(token), F.lit(f"{token[0]}\\{token[1:]}"))
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Deduplicate and render conversations from a table of (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation is dropped if its roles and texts are a prefix of a longer one, regardless of turn
    numbering. For exact duplicates, the smallest ``conv_id`` is kept and ``n_copies`` counts all copies.
    ``trained_spans`` holds the (start, end) code point offsets in ``text`` of the trained role's messages,
    including the closing delimiter. Reserved tokens in roles and texts are escaped. Each conversation
    yields one row per chunk of up to ``part_size`` turns; ``first_turn`` (a zero-based position) and
    ``n_turns`` give the range of turns in the chunk.

    Rows with a null ``conv_id`` are dropped. Null text becomes an empty string, a null role becomes
    ``unknown``, and null turn numbers sort last. Duplicate rows are removed, and distinct rows with the
    same turn number are ordered by role and the text's SHA-256. Long texts are not truncated, extra
    columns are ignored, and empty input yields no rows.
    """
    turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce("turn", F.lit(_NULL_TURN_SENTINEL)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = _assign_chunks(turns, part_size)

    def to_sortable_struct(turn: Column) -> Column:
        digest = _digest(turn["text"]).alias("digest")
        return F.struct(
            turn["turn"], turn["role"].alias("role"), digest, turn["text"].alias("text")
        )

    deduped_chunks = stage(_deduplicate_by_prefix(_compute_prefix_hashes(turns)))
    # Use a single join key: a separate part key that is always 0 would be optimized away, shuffling the text twice.
    turns, deduped_chunks = (
        df.withColumn("key", F.concat_ws(":", "conv_id", "part"))
        for df in (turns, deduped_chunks)
    )
    if fits_broadcast(deduped_chunks):
        turns = turns.join(F.broadcast(deduped_chunks), "key", "left_semi")
    # Aggregate before joining so turns are shuffled as one row per chunk and the join reuses the partitioning.
    return (
        turns.groupBy("key")
        .agg(F.collect_set(F.struct("turn", "role", "text")).alias("said"))
        .join(deduped_chunks.hint("shuffle_hash"), "key")
        .withColumn("said", F.sort_array(F.transform("said", to_sortable_struct)))
        .select(
            "conv_id",
            "first_turn",
            F.size("said").alias("n_turns"),
            "n_copies",
            *_render_turns(F.col("said"), template),
        )
    )


def _assign_chunks(turns: DataFrame, part_size: int) -> DataFrame:
    short_chats, long_chats = split_by_length(turns, part_size)
    short_chats = short_chats.withColumn("part", F.lit(0).cast("long"))
    if long_chats is None:
        return short_chats
    chunked_turns = assign_turn_positions(
        long_chats.distinct(), ["turn", "role", _digest(F.col("text"))], part_size
    )
    return short_chats.union(chunked_turns.select(*short_chats.columns))


def _digest(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 2 * _DIGEST_BYTES))


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each chunk's ``first_turn`` and the prefix ``hashes`` at its start and after each of its turns.

    A prefix hash is the sum of 94-bit hashes of each turn and its position, so the chunks of a very long
    conversation can be summed independently.
    """

    def hash_turn(turn: Column, i: Column) -> Column:
        fields = [F.col("first_turn") + i, turn["role"], turn["digest"]]
        high = F.xxhash64(*fields)
        low = F.xxhash64(*reversed(fields))
        return (high.cast("decimal(19)") * 2**30 + F.pmod(low, F.lit(2**30))).cast(
            _HASH_TYPE
        )

    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "role", _digest(F.col("text")).alias("digest")))
    )
    chunks = stage(
        turns.groupBy("conv_id", "part").agg(
            sorted_turns.alias("said"), F.size(sorted_turns).alias("n_turns")
        )
    )
    with_turn_hashes = _with_prefix_sum(
        chunks, F.col("n_turns"), "first_turn"
    ).withColumn("terms", F.transform("said", hash_turn))
    with_first_hash = _with_prefix_sum(
        with_turn_hashes,
        F.aggregate("terms", F.lit(0).cast(_HASH_TYPE), operator.add),
        "first_hash",
    )
    prefix_hashes = accumulate(F.array_prepend("terms", F.col("first_hash")))
    return with_first_hash.select(
        "conv_id", "part", "first_turn", prefix_hashes.alias("hashes")
    )


def _with_prefix_sum(chunks: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add the sum of ``value`` over the conversation's preceding chunks. Only nonzero sums are joined back."""
    chunk_values = chunks.select("conv_id", "part", value.alias("own"))
    running_totals = with_running_total(
        chunk_values, ["conv_id"], ["part"], F.col("own"), "reached"
    )
    prefix_sums = stage(
        running_totals.filter("reached <> own").selectExpr(
            "conv_id", "part", f"reached - own AS {output_col}"
        )
    )
    return chunks.join(prefix_sums, ["conv_id", "part"], "left").withColumn(
        output_col, F.coalesce(output_col, F.lit(0))
    )


def _deduplicate_by_prefix(chunks: DataFrame) -> DataFrame:
    """Drop conversations that are duplicates or proper prefixes; return the remaining chunks with ``n_copies``."""
    full_hashes = chunks.groupBy("conv_id").agg(
        F.max_by(F.element_at("hashes", -1), "part").alias("hash")
    )
    distinct_chats = full_hashes.groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    prefix_hashes = chunks.select(
        F.explode(F.slice("hashes", 1, F.size("hashes") - 1)).alias("hash")
    ).distinct()
    maximal_chats = distinct_chats.join(prefix_hashes, "hash", "left_anti")
    return chunks.join(maximal_chats, "conv_id").select(
        "conv_id", "part", "first_turn", "n_copies"
    )


def _render_turns(turns: Column, template: ChatTemplate) -> list[Column]:
    def render_header(turn: Column) -> Column:
        role = F.replace(
            template.escape(turn["role"]), F.lit(template.after_role), F.lit(" ")
        )
        return F.concat(F.lit(template.before_role), role, F.lit(template.after_role))

    def render_body(turn: Column) -> Column:
        return F.concat(template.escape(turn["text"]), F.lit(template.after_text))

    def get_trained_span(turn: Column, end: Column) -> Column:
        span = F.struct(
            (end - F.length(render_body(turn))).alias("start"), end.alias("end")
        )
        return F.when(turn["role"] == template.trained_role, span)

    rendered_turns = F.transform(
        turns, lambda turn: F.concat(render_header(turn), render_body(turn))
    )
    spans = F.zip_with(
        turns, accumulate(F.transform(rendered_turns, F.length)), get_trained_span
    )
    return [
        F.array_join(rendered_turns, "").alias("text"),
        F.array_compact(spans).alias("trained_spans"),
    ]
