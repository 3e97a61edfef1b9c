"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece belongs to size class k if its length is in (1/(k+1), 1/k] of the sequence capacity, and a
sequence of that class holds exactly k pieces. Pieces are classified independently, so each task
tokenizes and packs its own partition in one pass, with one open sequence per class and no shuffle.
"""

import operator
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellarflow.llm.batches import split_batches
from cellarflow.llm.tokens import ID_BYTES, broadcast_encoder

MAX_SEQUENCE_LENGTH = 2048
_PIECE_COLUMNS = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_SLICE_BYTES = 2**22
_TOKENS_PER_BATCH = 2**20
_SEQUENCE_COUNTER_BITS = 33


class _Piece(NamedTuple):
    document: dict
    start: int
    length: int
    ids: bytes
    doc_tokens: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    slack: float = 0.03,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and pack the result into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document's ``keys``, the piece's ``start`` within the document, its
    ``length`` and ``ids`` (32-bit little-endian), ``doc_tokens``, and its assigned ``sequence_id`` and
    ``offset``. Sequence ids are unique but not consecutive. See ``piece_lengths`` for ``slack``.

    Null or empty text produces only the EOS token. Long text is split, never truncated. Duplicate rows
    and rows with null keys are each packed in full. Within a size class, pieces are ordered by a hash
    of their keys, so task retries are deterministic. Other columns are ignored, and empty input
    returns no rows.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    sorted_docs = (
        docs.select(F.struct(*keys).alias("document"), "text")
        .sortWithinPartitions(F.xxhash64("document"), "document", "text")
        .withColumn("partition", F.spark_partition_id())
    )
    schema = StructType(
        [sorted_docs.schema["document"], *StructType.fromDDL(_PIECE_COLUMNS)]
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def tokenize_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[_Piece]:
        for batch in split_batches(batches, _SLICE_BYTES):
            for document, encoded in zip(
                batch["document"].to_pylist(), get_encoder().encode(batch["text"])
            ):
                ids, start = encoded.as_py() + eos_bytes, 0
                n_tokens = len(ids) // ID_BYTES
                for length in piece_lengths(n_tokens, capacity, slack):
                    yield _Piece(
                        document,
                        start,
                        length,
                        ids[start * ID_BYTES : (start + length) * ID_BYTES],
                        n_tokens,
                    )
                    start += length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        first_sequence_id = (
            first_batch["partition"][0].as_py() << _SEQUENCE_COUNTER_BITS
        )
        sequences = enumerate(
            _pack_harmonic_bins(
                tokenize_and_split(chain([first_batch], batches)), capacity
            ),
            first_sequence_id,
        )
        while rows := list(
            _placed(islice(sequences, _TOKENS_PER_BATCH // capacity + 1))
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return sorted_docs.mapInArrow(pack_partition, schema).select(
        "document.*", *schema.names[1:]
    )


def to_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per sequence, with its ``piece_lengths`` and ``ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two, which already batches efficiently.
    Pieces are deduplicated, and those with a null position, length or ids are dropped. Empty input returns no rows.
    """
    sorted_pieces = F.sort_array(
        F.array_distinct(F.collect_list(F.struct("offset", "length", "ids")))
    )
    n_pad_tokens = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.repeat(F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), n_pad_tokens)
    ids = F.unhex(F.concat_ws("", F.transform("pieces.ids", F.hex), padding))
    return (
        pieces.dropna(subset=["sequence_id", "offset", "length", "ids"])
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn(
            "n_tokens",
            F.aggregate("pieces.length", F.lit(0).cast("long"), operator.add),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.length").alias("piece_lengths"),
            ids.alias("ids"),
        )
    )


def piece_lengths(n_tokens: int, capacity: int, slack: float) -> Iterator[int]:
    """Yield a document's piece lengths: full sequences first, then the remainder, split to limit padding.

    While the remainder would leave more than ``slack * n_tokens`` padding in its slot, split off a piece that
    exactly fills the next smaller slot. With a slack of 1, only documents longer than ``capacity`` are split.
    """
    remaining = n_tokens
    while remaining:
        size_class = capacity // remaining
        fits = size_class > 0 and capacity / size_class - remaining <= slack * n_tokens
        length = remaining if fits else capacity // (size_class + 1)
        yield length
        remaining -= length


def _pack_harmonic_bins(
    pieces: Iterable[_Piece], capacity: int
) -> Iterator[list[_Piece]]:
    """Yield each bin of size class k once it holds k pieces, then repack the open bins with first-fit decreasing."""
    open_bins = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)
    remaining_pieces = sorted(
        chain.from_iterable(open_bins.values()), key=lambda piece: -piece.length
    )
    while remaining_pieces:
        free_capacity = capacity
        current_bin = []
        deferred = []
        for piece in remaining_pieces:
            if piece.length <= free_capacity:
                current_bin.append(piece)
                free_capacity -= piece.length
            else:
                deferred.append(piece)
        yield current_bin
        remaining_pieces = deferred


def _placed(sequences: Iterable[tuple[int, list[_Piece]]]) -> Iterator[tuple]:
    for sequence_id, pieces in sequences:
        offset = 0
        for piece in pieces:
            yield *piece, sequence_id, offset
            offset += piece.length
