"""Production settings shared by the corpus queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.llm import credentials, pii
from cellarflow.llm.mixing import ANY, MixtureConfig
from cellarflow.llm.packing import pack_documents

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1

# The sources of the two curated domains. Every other source counts as web text.
DOMAIN_SOURCES = {
    "wiki": ("src1", "src2", "src3"),
    "books": ("src4", "src5", "src6", "src7", "src8"),
}
# Upweight curated text and lower-resource languages relative to their share of the corpus.
WEIGHTS = {
    ("web",): 0.5,
    ("books",): 0.3,
    ("wiki",): 0.2,
    (ANY, "en"): 8,
    (ANY, "de"): 3,
    (ANY, "fr"): 3,
    (ANY, "es"): 2,
}
# Match the token count of the corpus, oversampling small sources.
BALANCED_MIXTURE = MixtureConfig(WEIGHTS, share=1.0, max_epochs=3)
# For a deduplicated corpus: balance by downsampling to 80% instead of repeating documents.
SINGLE_EPOCH_MIXTURE = MixtureConfig(WEIGHTS, share=0.8, max_epochs=1)
# Recognizers used for redaction: PII, and secrets that can be detected without a paired credential.
SENSITIVE_DATA_RECOGNIZERS = (
    *(
        pii.Recognizer(
            kind="secret",
            pattern=rule.pattern,
            confirm=rule.confirm,
            clue=rule.clue,
            score=1.0,
        )
        for rule in credentials.BASE_CREDENTIAL_RULES
    ),
    *pii.RECOGNIZERS,
)


def domain() -> Column:
    """Map a document's ``source`` to its domain."""
    curated = [
        F.when(F.col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    ]
    return F.coalesce(*curated, F.lit("web"))


def mixing_levels() -> list[Column]:
    """Return the hierarchy levels for the mixture weights: domain, language, source."""
    return [domain(), F.col("lang"), F.col("source")]


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout whose labels are reserved for classifier evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the production tokenizer, and add an ``ids_crc32`` checksum for each chunk.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_file, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
