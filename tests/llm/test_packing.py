import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellarflow.llm import queries, recipe
from cellarflow.llm.packing import pack_documents, piece_lengths, to_sequences
from cellarflow.llm.tokens import CachingEncoder
from tests.llm.support import load, write_corpus
from tests.support import plan_of


def tokenizer_file(name=recipe.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_reference_ids(texts, name=recipe.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def check_contiguous_and_sum_lengths(pieces, key_col, offset_col):
    """Assert that each key's pieces are contiguous from offset 0 and return the total length per key."""
    totals = Counter()
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == totals[piece[key_col]]
        totals[piece[key_col]] += piece.length
    return totals


@pytest.mark.parametrize("name", [recipe.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name):
    fragments = [
        " ",
        "  ",
        "\n",
        "\r",
        "\t",
        "\u00a0",
        "\u2003",
        "\u2028",
        "\u3000",
        "\u180e",
        "\x85",
        "\x1c",
        "\0",
    ]
    fragments += [
        ".",
        ",",
        "...",
        "'",
        "'s",
        "'ll",
        "the",
        "It",
        "é",
        "à",
        "12",
        "😀",
        "漢字",
        "<|endoftext|>",
    ]
    rng = random.Random(8)
    texts = [None, ""] + [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)
    ]
    encoder = CachingEncoder(Tokenizer.from_file(tokenizer_file(name)).to_str())
    column = pa.array(texts)
    encoded = [
        ids
        for batch in (column[:2], column[2:900], column[900:])
        for ids in encoder.encode(batch).to_pylist()
    ]
    assert list(map(unpacked, encoded)) == encode_reference_ids(texts, name)


@given(st.integers(1, 10_000), st.integers(1, 2048), st.sampled_from([0, 0.03, 1]))
def test_piece_lengths_cover_document_with_bounded_padding(n_tokens, capacity, slack):
    lengths = list(piece_lengths(n_tokens, capacity, slack))
    assert sum(lengths) == n_tokens and 0 < min(lengths) and max(lengths) <= capacity
    assert sum(
        capacity / (capacity // length) - length for length in lengths
    ) <= slack * n_tokens + len(lengths)
    assert slack < 1 or len(lengths) == -(-n_tokens // capacity)


def test_packs_each_sample_token_exactly_once_with_low_padding(spark, sample_dir):
    docs = load(sample_dir, "documents").to_pydict()
    layout = queries.packing_layout(spark, sample_dir)
    ids_by_doc = {
        doc_id: [*ids, 1]
        for doc_id, ids in zip(
            docs["doc_id"], encode_reference_ids(docs["text"]), strict=True
        )
    }
    pieces = layout.collect()
    for piece in pieces:
        ids = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start : piece.start + piece.length], "<u4")
        )
    assert check_contiguous_and_sum_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    sequence_lengths = check_contiguous_and_sum_lengths(
        pieces, "sequence_id", "offset"
    ).values()
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) >= 0.97 * 2048 * len(
        sequence_lengths
    )
    assert "Exchange" not in plan_of(layout)


def test_sequence_of_size_class_k_contains_k_documents(table):
    sizes = [64] * 2 + [33] * 3 + [32, 22] * 2 + [21, 17, 20] * 2 + [16, 13] * 4
    docs = table(
        "doc_id long, text string", *enumerate(" a" * (size - 1) for size in sizes)
    ).coalesce(1)
    sequences = defaultdict(list)
    for piece in pack_documents(
        docs, tokenizer_file(), 1, capacity=64, slack=1
    ).collect():
        sequences[piece.sequence_id].append(64 // piece.length)
    assert (
        sorted(sequences.values())
        == [[1]] * 5 + [[2] * 2] * 2 + [[3] * 3] * 2 + [[4] * 4] * 2
    )


def test_edge_case_rows_round_trip_through_padded_sequences(table):
    rows = [
        (1, 0, None),
        (2, 0, ""),
        (None, 0, "no id"),
        (3, 0, "twice"),
        (3, 1, "twice"),
        (4, 0, "a b é " * 30_000),
    ]
    docs = table(
        "doc_id long, epoch int, text string, length int, partition int",
        *((*row, 0, None) for row in rows),
    )
    packed = pack_documents(
        docs.repartition(9, "doc_id"),
        tokenizer_file(),
        1,
        capacity=100,
        keys=["doc_id", "epoch"],
    )
    sequences = {
        row.sequence_id: row
        for row in to_sequences(packed, pad_id=0, capacity=100).collect()
    }
    restored = defaultdict(list)
    for piece in sorted(packed.collect(), key=lambda piece: piece.start):
        ids = unpacked(sequences[piece.sequence_id].ids)
        restored[piece.doc_id, piece.epoch] += ids[
            piece.offset : piece.offset + piece.length
        ]
    assert restored == {
        row[:2]: [*ids, 1]
        for row, ids in zip(
            rows, encode_reference_ids(row[2] for row in rows), strict=True
        )
    }
    for sequence in sequences.values():
        n_pad_tokens = (
            0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        )
        assert (
            unpacked(sequence.ids)[sum(sequence.piece_lengths) :] == [0] * n_pad_tokens
        )


def test_packing_is_independent_of_row_order_within_partition(table):
    rows = [(i // 2, "word " * (i % 23)) for i in range(200)] * 2
    forward, backward = (
        pack_documents(
            table("doc_id long, text string", *ordered_rows).coalesce(1),
            tokenizer_file(),
            1,
            capacity=32,
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward == backward
    n_tokens = len(
        list(itertools.chain(*encode_reference_ids(text for _, text in rows)))
    )
    assert sum(piece.length for piece in forward) == n_tokens + len(rows)


def test_query_matches_reference_harmonic_bin_packing(spark, tmp_path):
    rng = random.Random(10)
    texts = [" word" * int(3000 ** rng.random()) for _ in range(600)]
    data_dir = write_corpus(
        tmp_path,
        documents=[(i, text, None, None, None) for i, text in enumerate(texts)],
    )
    by_size_class = defaultdict(list)
    ids = encode_reference_ids(texts)
    for (doc_id,) in spark.range(len(texts)).orderBy(F.xxhash64("id")).collect():
        lengths = list(piece_lengths(len(ids[doc_id]) + 1, 2048, 0.03))
        for start, length in zip(itertools.accumulate(lengths, initial=0), lengths):
            by_size_class[2048 // length].append((doc_id, start, length))
    bins = [
        (k, pieces[i : i + k])
        for k, pieces in by_size_class.items()
        for i in range(0, len(pieces), k)
    ]

    sequences = defaultdict(list)
    for piece in queries.packing_layout(spark, data_dir).orderBy("offset").collect():
        sequences[piece.sequence_id].append((piece.doc_id, piece.start, piece.length))
    full_bins = [pieces for k, pieces in bins if len(pieces) == k]
    leftover_pieces = [
        piece
        for pieces in sequences.values()
        if pieces not in full_bins
        for piece in pieces
    ]
    assert (
        all(pieces in sequences.values() for pieces in full_bins)
        and len(full_bins) > 50
    )
    assert sorted(leftover_pieces) == sorted(
        piece for k, pieces in bins if len(pieces) < k for piece in pieces
    )


def test_to_sequences_handles_empty_input_nulls_and_duplicates(table):
    schema = "sequence_id long, offset long, length long, ids binary"
    token_1 = b"\1\0\0\0"
    token_2 = b"\2\0\0\0"
    pieces = [
        (0, 1, 2, token_2 * 2),
        (0, 0, 1, token_1),
        (0, 0, 1, token_1),
        (0, 3, 1, None),
        (None, 0, 1, token_1),
    ]
    assert to_sequences(table(schema, *pieces), 0, capacity=4).collect() == [
        (0, 3, [1, 2], token_1 + token_2 * 2 + bytes(4))
    ]
    assert to_sequences(table(schema), 0).isEmpty()
