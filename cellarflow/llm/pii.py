"""PII detection and redaction using regex matching, checksum validation and context keyword scoring.

Only built-in Spark functions are used, with no shuffle. Patterns use possessive quantifiers and match
only at the start of a character run, which prevents catastrophic backtracking and stack overflows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.spans import SpanDetector, find_spans, redact

MIN_SCORE = 0.5
_CONTEXT_CHARS = 40
_HINT_GAIN, _DOUBT_LOSS = 0.3, 0.2

# Country codes by IBAN length, for the countries that use IBANs most. Others are not held to a fixed length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT",
    28: "CY|HU|PL",
}


@dataclass(frozen=True, kw_only=True)
class Recognizer(SpanDetector):
    """A detector for one PII type, with a base confidence ``score`` for validated matches.

    A positive keyword (``hints``) within 40 characters raises the score by 0.3, and a negative keyword
    (``doubts``) lowers it by 0.2. The context window stops at adjacent candidates of the same type.
    """

    score: float
    hints: Sequence[str] = ()
    doubts: Sequence[str] = ()
    clue: str = "[0-9]"

    def details(self, match: Column) -> list[Column]:
        context_chars = F.lit(_CONTEXT_CHARS)
        context = F.concat_ws(
            " ",
            F.right(match["before"], context_chars),
            F.left(match["after"], context_chars),
        )
        score = F.lit(self.score)
        for keywords, adjustment in (
            (self.hints, _HINT_GAIN),
            (self.doubts, -_DOUBT_LOSS),
        ):
            if keywords:
                score += adjustment * context.rlike(
                    rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})"
                ).cast("int")
        return [F.least(F.round(score, 2), F.lit(1.0)).alias("score")]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in ``value`` pass the Luhn checksum. Requires at least one digit."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), compute_luhn_term
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: (total + term) % 10) == 0


def passes_mod97(value: Column) -> Column:
    """Check whether an IBAN passes the ISO 7064 mod-97 checksum, ignoring spaces."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(F.translate(value, " ", ""), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & passes_luhn(value)


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _build_iban_pattern() -> str:
    country_patterns = [
        f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES.items()
    ]
    fallback_pattern = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"
    return f"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{'|'.join(country_patterns)}|{fallback_pattern})(?![A-Za-z0-9])"


_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# Base scores are at least 0.7, so a negative keyword cannot push these below MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        score=0.9,
        hints=("mail", "email", "contact", "courriel", "correo"),
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        confirm=_is_ip_address,
        score=0.7,
        hints=("ip", "address", "host", "client", "adresse", "dirección"),
        doubts=("version", "release", "build", "section"),
    ),
    Recognizer(
        kind="card",
        pattern="[0-9](?:[ -]?[0-9]){13,}+",
        confirm=_is_card,
        score=0.7,
        hints=(
            "card",
            "visa",
            "mastercard",
            "amex",
            "credit",
            "kreditkarte",
            "carte",
            "tarjeta",
        ),
        doubts=("imei", "order", "tracking", "invoice"),
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=lambda value: F.length(_extract_digits(value)).between(10, 15),
        score=0.7,
        hints=_PHONE_WORDS,
    ),
)
# A valid checksum is sufficient for an IBAN. The other formats resemble ordinary numbers and need a positive keyword.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        kind="iban",
        pattern=_build_iban_pattern(),
        confirm=passes_mod97,
        score=0.8,
        hints=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        kind="us_ssn",
        pattern="(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        confirm=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        score=0.3,
        hints=("ssn", "social security", "taxpayer"),
        doubts=("order", "part", "invoice"),
    ),
    Recognizer(
        kind="ca_sin",
        pattern="(?<![0-9-])[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{3}(?![0-9-])",
        confirm=passes_luhn,
        score=0.3,
        hints=("social insurance", "assurance sociale"),
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?=[0-9(])(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        score=0.3,
        hints=_PHONE_WORDS,
        doubts=("order", "part", "invoice"),
    ),
)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in ``text`` as (kind, start, end, score), sorted by start and then by recognizer order."""
    return F.filter(
        find_spans(text, recognizers), lambda span: span["score"] >= min_score
    )


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column by applying ``find_pii_spans`` to each ``text``, without truncation.

    Null or empty text has no spans. Spans of different types may overlap or tie. All rows are preserved,
    including duplicates, and empty input returns no rows. An existing ``spans`` column is overwritten;
    other columns pass through unchanged, including nulls.
    """
    return docs.withColumn(
        "spans", find_pii_spans(F.col("text"), recognizers, min_score)
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the spans that ``detect_pii`` finds in ``text`` with placeholders such as ``[EMAIL]``.

    All rows and other columns are preserved. Null text and text with no detected PII are left unchanged.
    """
    return docs.withColumn(
        "text",
        redact(F.col("text"), find_pii_spans(F.col("text"), recognizers, min_score)),
    )
