import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from cellarflow.llm import queries, simhash
from cellarflow.llm.components import connected_components
from tests.llm.support import load, write_corpus


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_reference_components(fingerprints, max_distance):
    """Return the smallest index in each fingerprint's connected component, using all-pairs Hamming distances."""
    values = np.array(fingerprints, np.uint64)
    src, dst = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    labels = np.arange(len(values))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
    return labels.tolist()


def test_query_matches_brute_force_on_sample_and_edge_case_texts(
    spark, sample_dir, tmp_path
):
    texts = load(sample_dir, "documents")["text"].to_pylist()
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "one\x0b\x0c",
        "one TWO",
        "É\u00a0é\x1c\x85😀 x y",
    ]
    texts.append("a b c " * 12_000 + "z " * 36_000)
    data_dir = write_corpus(
        tmp_path,
        documents=[(i, text, None, None, None) for i, text in enumerate(texts)],
    )
    fingerprints = [compute_reference_fingerprint(text) for text in texts]
    expected = list(
        zip(
            range(len(texts)),
            (f"{value:016x}" for value in fingerprints),
            find_reference_components(fingerprints, 2),
        )
    )
    assert sorted(queries.near_duplicate_groups(spark, data_dir).collect()) == expected


@pytest.mark.parametrize("reach", [0, 2])
def test_sharding_preserves_components_of_chains_clusters_and_duplicates(table, reach):
    rng = random.Random(7)

    def flip_bits(fingerprint, n_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(1500)]
    fingerprints += [
        flip_bits(fingerprint, rng.randint(1, 3)) for fingerprint in fingerprints
    ]
    fingerprints += itertools.accumulate([2] * 200, flip_bits, initial=fingerprints[0])
    fingerprints += [
        flip_bits(fingerprints[1], rng.randint(1, 4)) for _ in range(1200)
    ] + [fingerprints[2]] * 300
    rng.shuffle(fingerprints)
    df = table(
        "doc_id long, fingerprint long",
        *enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
    )
    clustered = simhash.cluster_fingerprints(df, reach, shard_size=600).orderBy(
        "doc_id"
    )
    assert [
        row.component_id for row in clustered.collect()
    ] == find_reference_components(fingerprints, reach)


def test_connected_components_of_star_and_chain_without_broadcast(table, no_broadcast):
    edges = (
        [(5000, i) for i in range(100, 9000)]
        + [(i, i + 1) for i in range(8)]
        + [(50, 50)]
    )
    labels = dict(
        connected_components(table("node long, other long", *edges)).collect()
    )
    for members in range(100, 9000), range(9), [50]:
        (label,) = {labels[node] for node in members}
        assert label in members


def test_deduplication_keeps_exactly_one_row_per_group(table):
    rows = [
        (3, "a b c"),
        (1, "A  b c"),
        (1, "A  b c"),
        (None, "a b c"),
        (None, "alone"),
        (None, "alone"),
    ]
    rows += [(7, None), (8, ""), (9, "x y z"), (9, "other words entirely")]
    schema = "doc_id long, text string, fingerprint int, identity int, `a.b` int"
    deduped = simhash.drop_near_duplicates(
        table(schema, *((*row, 1, None, 3) for row in rows))
    )
    expected = [
        (1, "A  b c"),
        (None, "alone"),
        (7, None),
        (9, "x y z"),
        (9, "other words entirely"),
    ]
    assert sorted(map(tuple, deduped.collect()), key=str) == sorted(
        ((*row, 1, None, 3) for row in expected), key=str
    )
