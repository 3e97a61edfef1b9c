import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cellarflow.functions.draws import random_bits
from cellarflow.llm import queries, recipe
from cellarflow.llm.mixing import ANY, MixtureConfig, allocate_quotas, sample_mixture
from tests.llm.support import load, write_corpus


def quotas(table, supplies, config):
    leaves = table(
        "path array<string>, supply long",
        *((list(path), n) for path, n in supplies.items()),
    )
    return {
        "".join(row.path): row.quota
        for row in allocate_quotas(leaves, 2, config).collect()
    }


def test_shortfall_is_redistributed_to_siblings_before_parent_level(table):
    config = MixtureConfig(
        {(ANY, "y"): 3, ("b", "y"): 1, ("c",): 0}, total_tokens=800, max_epochs=2
    )
    ample_supply = {"bx": 1000, "by": 1000, "cx": 1000}
    assert quotas(table, {"ax": 1000, "ay": 50, **ample_supply}, config) == {
        "ax": 300,
        "ay": 100,
        "bx": 200,
        "by": 200,
    }
    assert quotas(table, {"ax": 100, "ay": 50, **ample_supply}, config) == {
        "ax": 200,
        "ay": 100,
        "bx": 250,
        "by": 250,
    }
    assert quotas(table, {"ax": 10, "ay": 20, "bx": 30}, config) == {
        "ax": 20,
        "ay": 40,
        "bx": 60,
    }


def test_each_leaf_samples_full_epochs_then_prefix_closest_to_quota(
    table, no_broadcast
):
    rng = random.Random(4)
    sources = ["hot"] * 40_000 + ["small"] * 300 + [None] * 5000
    input_rows = (
        (i, None, source, rng.randint(1, 9)) for i, source in enumerate(sources)
    )
    docs = table("doc_id long, text string, source string, n int", *input_rows)
    config = MixtureConfig(
        {("hot",): 50, ("small",): 0.2}, total_tokens=102_400, max_epochs=3, seed=7
    )
    expected_quotas = {"hot": 100_000, "small": 400, None: 2000}
    sort_keys = [
        F.shiftrightunsigned(
            random_bits(7, "epoch", F.lit(i).cast("long"), "doc_id"), 2
        )
        for i in range(3)
    ]
    rows = docs.withColumn("draws", F.array(*sort_keys)).collect()

    def iter_reference_sample(source_quotas):
        for source, quota in source_quotas.items():
            source_rows = [row for row in rows if row.source == source]
            stream = [
                (row, epoch)
                for epoch in range(3)
                for row in sorted(source_rows, key=lambda row: row.draws[epoch])
            ]
            prefix_sums = list(
                itertools.accumulate((row.n for row, _ in stream), initial=0)
            )
            cutoff = min(
                range(len(prefix_sums)), key=lambda i: abs(prefix_sums[i] - quota)
            )
            yield from ((row.doc_id, epoch) for row, epoch in stream[:cutoff])

    def collect_sample(docs, config):
        return sorted(
            sample_mixture(docs, ["source"], config, F.col("n"))
            .select("doc_id", "epoch")
            .collect()
        )

    assert collect_sample(docs, config) == sorted(
        iter_reference_sample(expected_quotas)
    )
    upsampling_config = MixtureConfig(
        {("hot",): 0}, total_tokens=7000, max_epochs=3, seed=7
    )
    assert collect_sample(docs.repartition(5), upsampling_config) == sorted(
        iter_reference_sample({"small": 3500, None: 3500})
    )


def test_query_matches_recursive_reference_with_shortfalls_at_three_levels(
    spark, tmp_path
):
    rng = random.Random(9)
    supply = Counter()
    max_words = 9
    domains = {
        source: name
        for name, sources in recipe.DOMAIN_SOURCES.items()
        for source in sources
    }
    sources = ["src0", "src9", "src1", "src2", "src4", "src5"]
    languages = ["en", "de", "fr", "es", "nl"]
    docs = []
    for doc_id in range(4000):
        (source,), (language,) = rng.choices(
            sources, [70, 5, 3, 1, 18, 1]
        ), rng.choices(languages, [9, 9, 1, 2, 5])
        docs.append((doc_id, "w " * rng.randint(1, max_words), language, source, None))
        supply[domains.get(source, "web"), language, source] += len(docs[-1][1].split())
    exhausted = defaultdict(set)

    def allocate_budget(node, budget):
        if len(node) == 3:
            return {node: budget}
        capacity, allocated = Counter(), {}
        for leaf in (leaf for leaf in supply if leaf[: len(node)] == node):
            capacity[leaf[: len(node) + 1]] += 3 * supply[leaf]
        weights = {
            child: recipe.WEIGHTS.get(child, recipe.WEIGHTS.get((ANY, *child[1:]), 1))
            for child in capacity
        }
        while pending := capacity.keys() - allocated.keys():
            rate = (budget - sum(allocated.values())) / sum(
                weights[child] for child in pending
            )
            capped = {
                child: capacity[child]
                for child in pending
                if capacity[child] <= rate * weights[child]
            }
            allocated |= capped or {child: rate * weights[child] for child in pending}
            exhausted[len(node)] |= capped.keys()
        return {
            leaf: quota
            for child, share in allocated.items()
            for leaf, quota in allocate_budget(child, share).items()
        }

    sampled = Counter()
    for row in queries.mixed_corpus(
        spark, write_corpus(tmp_path, documents=docs)
    ).collect():
        sampled[row.domain, row.lang, row.source] += len(row.text.split())
    assert all(
        abs(sampled[leaf] - quota) <= max_words / 2 + 1
        for leaf, quota in allocate_budget((), supply.total()).items()
    )
    assert all(exhausted[depth] for depth in range(3))


def test_handles_edge_case_rows_and_column_name_collisions(table):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "c"),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "word " * 200_000),
    ]
    schema = "doc_id long, text string, lang string, leaf int, tokens int, `a.b` int, document int, Epoch string"
    docs = table(schema, *((*row, None, 1, 2, 3, None, "old") for row in rows))
    actual = (
        sample_mixture(docs, ["lang"], MixtureConfig({}, share=5, max_epochs=2))
        .drop("text", "lang")
        .collect()
    )
    assert Counter(actual) == Counter(
        (doc_id, 1, 2, 3, None, epoch) for doc_id in (1, 1, None, 5) for epoch in (0, 1)
    )


def test_mixed_corpus_matches_target_weights(spark, larger_dir):
    total_words = sum(
        len(text.split()) for text in load(larger_dir, "documents")["text"].to_pylist()
    )
    by_domain = Counter()
    by_language = Counter()
    doc_counts = Counter()
    for row in queries.mixed_corpus(spark, larger_dir).collect():
        by_domain[row.domain] += len(row.text.split()) / total_words
        by_language[row.lang] += len(row.text.split()) / total_words
        doc_counts[row.doc_id] += 1
    targets = {
        "web": 0.5,
        "books": 0.3,
        "wiki": 0.2,
        "en": 0.5,
        "de": 3 / 16,
        "fr": 3 / 16,
        "es": 1 / 8,
    }
    assert all(
        abs((by_domain + by_language)[name] - share) < 0.02
        for name, share in targets.items()
    )
    assert max(doc_counts.values()) == 3
