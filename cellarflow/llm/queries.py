"""Queries that apply each operator to a full table in a corpus directory, using production settings."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.llm import credentials, pii, quality, recipe, spans, spelling, toxicity
from cellarflow.llm.chats import format_chats
from cellarflow.llm.exact_search import quantize, top_inner_products
from cellarflow.llm.main_text import extract_main_text
from cellarflow.llm.mixing import sample_mixture
from cellarflow.llm.multiprobe import approximate_neighbors
from cellarflow.llm.repair import repair_conversations
from cellarflow.llm.simhash import find_near_duplicates
from cellarflow.llm.tables import read_table


def toxicity_scores(
    spark: SparkSession, data_dir: str, prior: float | None = None
) -> DataFrame:
    """Return each document's toxicity probability, from a model trained without the labels of the 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~recipe.is_held_out()), prior
    )
    scored = docs.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and positions of PII in each document, without the matched values."""
    detections = pii.detect_pii(read_table(spark, data_dir, "documents"))
    return detections.select(
        "doc_id",
        *spans.summarize_spans(
            F.col("spans"), [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
        ),
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a balanced mixture the size of the corpus, with one row per document for each epoch that uses it."""
    mixed = sample_mixture(
        read_table(spark, data_dir, "documents"),
        recipe.mixing_levels(),
        recipe.BALANCED_MIXTURE,
    )
    return mixed.withColumn("domain", recipe.domain())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 approximate nearest neighbors of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_neighbors(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    return recipe.pack_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and positions of secrets in each document, without the matched values."""
    detections = credentials.find_secrets(read_table(spark, data_dir, "documents"))
    return detections.select(
        "doc_id",
        *spans.summarize_spans(
            F.col("spans"), [rule.kind for rule in credentials.BASE_CREDENTIAL_RULES]
        ),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations that are not a prefix of another as ChatML, with assistant spans as ``start:end``."""
    chats = format_chats(read_table(spark, data_dir, "conversations"))
    span_strings = F.transform(
        "trained_spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return chats.withColumn("trained_spans", F.array_join(span_strings, ","))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "content_path",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner product matches for each id divisible by 50, with embeddings quantized to steps of 1/256."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sufficiently long word in the documents to its likely canonical spelling."""
    return spelling.group_variants(
        spelling.extract_word_occurrences(read_table(spark, data_dir, "documents"))
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's fault counts, minimum-cost edit script and repaired turns."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics, whether it passes the quality rules, and which rules it fails."""
    assessed = quality.assess_quality(read_table(spark, data_dir, "documents"))
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit([rule.name for rule in quality.BASE_RULES])
    )
    violations = F.array_join("broken_rules", ",").alias("broken_rules")
    return assessed.select(
        "doc_id", *stat_cols, base_failed.alias("base_failed"), "kept", violations
    )


def definition(name: str) -> str:
    """Return the reference DuckDB SQL for a query that has a ``.sql`` file in this package."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
