"""Extract the main text of web pages by majority vote among each host's pages.

Scoring a page in isolation is unreliable: a long list of teasers can outscore a short article. Pages on
a host share templates, so each page scores its containers and votes for the best one's tag and class
path. Votes are aggregated per host, and each page is then reparsed using its top-voted winning path.

Votes are aggregated map-side before the shuffle, and a hot host's paths are salted in the join with
the winning paths. Pages are shuffled only if the override table is too large to broadcast.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.containers import Page
from cellarflow.operators.joins import lookup_join
from cellarflow.workspace import stage


def extract_main_text(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text``, and the ``content_path`` it was extracted from.

    Uses the host's top-voted winning path that contains text on the page, breaking ties by hash. If there
    is none, or the page has no host, falls back to the page's highest-scoring path. A boilerplate-like name
    only lowers a path's score. The text consists of the path's blocks in document order, one per line, with
    HTML entities decoded and whitespace collapsed, excluding nested menus, footers, sidebars, notices, ads,
    forms, scripts and user comments. A headline directly above the path is prepended if the
    page title starts with it.

    Null, empty or boilerplate-only ``html`` yields empty text and a null path. Long, deeply nested and
    malformed pages are parsed in full. Each input row yields one output row and one vote, including
    duplicates and null ids. Other columns are ignored, and empty input yields no rows.
    """

    def extract(html: str | None, override_key: int | None) -> tuple[str, str | None]:
        page = Page(html or "")
        path = page.own_choice() if override_key is None else page.paths[override_key]
        return (page.text_under(path), str(path)) if path else ("", None)

    @F.arrow_udf("text string, content_path string")
    def extract_udf(html: pa.Array, override_keys: pa.Array) -> pa.Array:
        results = [
            extract(page.as_py(), key.as_py())
            for page, key in zip(html, override_keys, strict=True)
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "content_path": pa.string()})
        )

    # Ids may be duplicated or null, so the join key is a hash of what determines a page's path: its host and HTML.
    host = extract_host(F.col("url"))
    digest = F.sha2(F.concat(host, F.lit("/"), "html"), 256)
    keyed_pages = pages.select(
        "page_id", "url", "html", host.alias("host"), digest.alias("digest")
    )
    with_overrides = lookup_join(
        keyed_pages,
        stage(_find_path_overrides(keyed_pages, min_votes)),
        "digest",
        spread_by="page_id",
    )
    extracted = with_overrides.select(
        "page_id", "url", extract_udf("html", "winner").alias("found")
    )
    return extracted.select("page_id", "url", "found.*")


def _find_path_overrides(keyed_pages: DataFrame, min_votes: int) -> DataFrame:
    """Return the ``digest`` and top-voted path (``winner``) of each distinct page whose own best path differs.

    A path wins on its host with at least ``min_votes`` votes and a majority of the pages where it contains text.
    """

    def compute_vote(html: str | None) -> tuple[int | None, list[int]]:
        page = Page(html or "")
        best_path = page.own_choice()
        return best_path.key if best_path else None, page.candidates()

    @F.arrow_udf("choice long, paths array<long>")
    def compute_vote_udf(html: pa.Array) -> pa.Array:
        fields = {"choice": pa.int64(), "paths": pa.list_(pa.int64())}
        return pa.array(
            [compute_vote(page.as_py()) for page in html], pa.struct(fields)
        )

    votes = keyed_pages.filter(F.col("host").isNotNull()).select(
        "digest", "host", compute_vote_udf("html").alias("ballot")
    )
    staged_votes = stage(votes.withColumn("row", F.monotonically_increasing_id()))
    candidates = staged_votes.withColumn("path", F.explode("ballot.paths")).selectExpr(
        "row",
        "digest",
        "path",
        "path <=> ballot.choice AS is_choice",
        "concat(host, '/', path) AS template",
    )
    winners = (
        candidates.groupBy("template")
        .agg(F.count_if("is_choice").alias("n_votes"), F.count("*").alias("n_pages"))
        .filter(
            (F.col("n_votes") >= min_votes) & (2 * F.col("n_votes") > F.col("n_pages"))
        )
        .drop("n_pages")
    )
    return (
        lookup_join(
            candidates, stage(winners), "template", spread_by="row", how="inner"
        )
        .groupBy("digest")
        .agg(F.min(F.struct(-F.col("n_votes"), "path", "is_choice")).alias("best"))
        .filter(~F.col("best.is_choice"))
        .select("digest", F.col("best.path").alias("winner"))
    )


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without the port or leading ``www.``, or null if it has no host."""
    return F.nullif(
        F.regexp_extract(
            F.lower(url), r"^[^/?#]*//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1
        ),
        F.lit(""),
    )
