"""Pipeline that converts raw documents into packed training sequences.

Each stage reads the previous stage's full output from Parquet in shared storage, so losing an
executor recomputes at most part of one stage. All stages except the last return documents.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.llm import mixing, pii, recipe, simhash, toxicity
from cellarflow.llm.tables import read_table
from cellarflow.session import build_session
from cellarflow.workspace import new_scratch_path, store


def drop_toxic(
    spark: SparkSession, docs: DataFrame, sf_dir: str, prior: float | None = None
) -> DataFrame:
    """Fit a toxicity model on ``docs`` and the toxic labels in ``sf_dir``, then drop documents classified as toxic.

    The toxic fraction is estimated unless ``prior`` is given. Rows are scored only on their full, untruncated
    text, so duplicates get the same result. Null and empty texts score lowest, and all rows are kept if there
    is no confirmed toxic example. Other columns pass through, and empty input produces empty output.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~recipe.is_held_out())
    return toxicity.fit_toxicity(docs, labels, prior).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near or exact duplicates.

    Null and empty texts form one group, and long texts are fingerprinted in full. Other columns pass
    through, and empty input produces empty output.
    """
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII, passwords, tokens and keys with placeholders, and recompute ``n_chars``.

    All rows are kept, including duplicates, and null text gets a null count. Long texts are scanned in full.
    Other columns pass through, and empty input produces empty output.
    """
    return pii.redact_pii(docs, recipe.SENSITIVE_DATA_RECOGNIZERS).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents to 80% of the total word count, matching the target weights as closely as possible.

    Null and empty texts are dropped, long texts are never truncated, and duplicates are kept or dropped together.
    A null source or language forms its own group. Other columns pass through, except ``epoch``, and empty input
    produces empty output.
    """
    return mixing.sample_mixture(
        docs, recipe.mixing_levels(), recipe.SINGLE_EPOCH_MIXTURE
    ).drop("epoch")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences and return one row per document chunk, with its ids.

    Null text is treated as empty, long texts are split into chunks, and duplicate rows are each packed in full.
    Other columns are ignored, and empty input produces empty output.
    """
    return recipe.pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, prior: float | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces empty output."""
    docs = read_table(spark, sf_dir, "documents")
    options = {drop_toxic: {"prior": prior}}
    for name, stage_fn in STAGES:
        docs = store(
            stage_fn(spark, docs, sf_dir, **options.get(stage_fn, {})),
            new_scratch_path(spark, name),
        )
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse command-line arguments, run all stages and write the packed chunks as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="folder of the documents and labels")
    parser.add_argument("output", help="folder for the pieces; it must not exist yet")
    parser.add_argument(
        "--prior", type=float, help="toxic share of the corpus; estimated if not given"
    )
    args = parser.parse_args(argv)
    run(spark or build_session(), args.data_dir, args.prior).write.parquet(args.output)


if __name__ == "__main__":
    main()
