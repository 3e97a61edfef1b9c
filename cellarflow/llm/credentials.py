"""Secret scanning that links the components of a credential: identifier, secret and endpoint.

Strong matches, such as a long token in an assignment, are reported on their own. Weak matches, such as
a username, short password or hostname, are reported only with a complementary match in the same
scope. Uses only built-in Spark functions, and stores or shuffles only offsets, never text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarflow.llm.spans import SpanDetector, accumulate, find_spans, let, find_matches
from cellarflow.workspace import stage

# A blank line or a line beginning with a [section] header starts a new scope.
_SCOPE_DELIMITER = r"\n[ \t\r]*+\n|\n\[[^\]\n]{1,80}\]"
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_OPERATOR = r"""["']? *+[:=] *+["']?"""
_VALUE_CHARACTER = "[A-Za-z0-9+/_.=-]"
_LONG_ASSIGNMENT = (
    f"(?i)^(?:{_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE_CHARACTER}{{8}}"
)


@dataclass(frozen=True, kw_only=True)
class CredentialRule(SpanDetector):
    """A credential detection rule. ``role`` is identifier, secret or endpoint; ``weak`` matches require a partner."""

    role: str
    weak: bool = False

    def details(self, match: Column) -> list[Column]:
        return [F.lit(self.role).alias("role"), F.lit(self.weak).alias("weak")]


BASE_CREDENTIAL_RULES = (
    CredentialRule(
        kind="assign",
        role="secret",
        pattern=f"(?i)(?:{_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE_CHARACTER}++",
        confirm=lambda value: value.rlike(_LONG_ASSIGNMENT),
        clue="[:=]",
    ),
    CredentialRule(
        kind="access", role="identifier", pattern="AKIA[A-Z0-9]{12,}+", clue="AKIA"
    ),
    CredentialRule(kind="hex", role="secret", pattern="[0-9a-f]{32,}+"),
)
CREDENTIAL_RULES = (
    *BASE_CREDENTIAL_RULES,
    CredentialRule(
        kind="account",
        role="identifier",
        weak=True,
        pattern=(
            "(?i)(?<![a-z])(?:(?:client|app|tenant)_?id|account_?(?:sid|name)|user(?:_?name|_?id)?|uid|login)"
            rf"{_ASSIGNMENT_OPERATOR}[\w.@-]{{2,}}+"
        ),
        clue="[:=]",
    ),
    CredentialRule(
        kind="passphrase",
        role="secret",
        weak=True,
        pattern=(
            f"(?i)(?:{_SECRET_NAMES}|(?<![a-z])(?:pwd|pass|(?:secret|access|account|private)_?key))"
            rf"""{_ASSIGNMENT_OPERATOR}[^\s"';,]{{3,}}+"""
        ),
        confirm=lambda value: ~value.rlike(_LONG_ASSIGNMENT),
        clue="[:=]",
    ),
    CredentialRule(
        kind="url_login",
        role="secret",
        weak=True,
        pattern=r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)",
        clue="[:=]",
    ),
    CredentialRule(
        kind="opaque_key",
        role="secret",
        weak=True,
        pattern="(?<![A-Za-z0-9+/.])[A-Za-z0-9+/]{32,}+={0,2}",
        confirm=lambda value: value.rlike("^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"),
        clue="[0-9]",
    ),
    CredentialRule(
        kind="endpoint",
        role="endpoint",
        weak=True,
        pattern=(
            r"(?i)(?<![a-z])(?:(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|ldaps?)://"
            r"|https?://(?:(?:api|auth|login|s3)[.-]|[^\s/@]++@)"
            rf"""|(?:host(?:name)?|endpoint(?:_?url)?|server){_ASSIGNMENT_OPERATOR})[^\s"'<>;,]{{3,}}+"""
        ),
        clue="[:=]",
    ),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[CredentialRule] = CREDENTIAL_RULES,
    max_distance: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and the credential ``spans`` in its ``text``, scanned without truncation.

    Spans are (kind, start, end, role, partner_start), sorted by start and then in the order of ``rules``.
    A secret and an identifier or endpoint are partners if they share a scope and, when ``max_distance``
    is set, are at most that many characters apart. ``partner_start`` is the offset of the nearest partner
    (the earlier on ties). Without a partner it is null, and weak matches are dropped.

    Returns one row per input row, including duplicates and null ids, and never pairs spans across rows.
    Null or empty text yields no spans, and empty input yields no rows. Other columns are ignored.
    """
    scoped_spans = let(
        find_spans(F.col("text"), rules),
        lambda spans: _with_scopes(F.col("text"), spans),
    )
    scanned = stage(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            scoped_spans.alias("parts"),
        )
    )
    candidates = scanned.select("row", "doc_id", F.inline("parts"))

    span = F.struct("kind", "start", "end", "role", "partner_start").alias("span")
    reported = F.when(
        ~F.col("weak") | F.col("partner_start").isNotNull(), F.struct("place", span)
    )
    findings = (
        _match_nearby_spans(candidates, max_distance)
        .groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_list(reported))["span"].alias("spans"))
    )
    unmatched_docs = scanned.filter(F.size("parts") == 0).select(
        "doc_id", F.array().alias("spans")
    )
    return findings.drop("row").unionByName(unmatched_docs)


def _with_scopes(text: Column, spans: Column) -> Column:
    """Add ``place`` (the array index) and ``scope`` (the number of preceding scope delimiters) to each span."""

    def to_markers(matches: Column, is_break: int) -> Column:
        return F.transform(
            matches,
            lambda span: F.struct(
                span["start"].alias("start"), F.lit(is_break).alias("is_break")
            ),
        )

    def count_preceding_breaks(is_break: Column) -> Column:
        return F.filter(accumulate(is_break), lambda _, idx: is_break[idx] == 0)

    sorted_markers = F.sort_array(
        F.concat(
            to_markers(spans, 0), to_markers(find_matches(text, _SCOPE_DELIMITER), 1)
        )
    )
    scopes = let(sorted_markers["is_break"], count_preceding_breaks)
    scoped_spans = F.transform(
        scopes,
        lambda scope, idx: spans[idx].withField("scope", scope).withField("place", idx),
    )
    return F.when(F.size(spans) > 0, scoped_spans).otherwise(F.array())


def _match_nearby_spans(candidates: DataFrame, max_distance: int | None) -> DataFrame:
    """Find each span's nearest partner by sweeping each scope in both directions, avoiding a pairwise interval join.

    Each span emits a probe row at its start and a target row at its end. Its nearest partner is either the
    last to end before it starts, or the first to start among the rest, which include all overlapping spans.
    """
    is_secret = F.col("role") == "secret"
    probes = candidates.withColumns(
        {
            "at": F.col("start"),
            "is_offer": F.lit(False),
            "partner_is_secret": ~is_secret,
        }
    )
    targets = candidates.withColumns(
        {"at": F.col("end"), "is_offer": F.lit(True), "partner_is_secret": is_secret}
    )
    scope_window = Window.partitionBy("row", "scope", "partner_is_secret")

    def find_best_target(direction: Callable[[str], Column], rank: Column) -> Column:
        window = scope_window.orderBy(
            direction("at"), direction("is_offer")
        ).rowsBetween(Window.unboundedPreceding, 0)
        return F.min(
            F.when(F.col("is_offer"), F.struct(rank.alias("rank"), "start", "end"))
        ).over(window)

    def with_gap(partner: Column) -> Column:
        gap = F.greatest(
            partner["start"] - F.col("end"), F.col("start") - partner["end"], F.lit(0)
        )
        return F.when(
            partner.isNotNull(),
            F.struct(gap.alias("gap"), partner["start"].alias("start")),
        )

    with_neighbors = probes.unionByName(targets).withColumns(
        {
            "previous": find_best_target(F.asc, -F.col("end")),
            "next": find_best_target(F.desc, F.col("start")),
        }
    )
    nearest = F.least(with_gap(F.col("previous")), with_gap(F.col("next")))
    partner_start = (
        nearest["start"]
        if max_distance is None
        else F.when(nearest["gap"] <= max_distance, nearest["start"])
    )
    return with_neighbors.filter(~F.col("is_offer")).select(
        *candidates.columns, partner_start.alias("partner_start")
    )
