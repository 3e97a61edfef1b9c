"""Rule-based quality filtering with configurable thresholds, following Rae et al. (2021).

Each rule bounds one text statistic or the ratio of two. The rules compile to a single projection of
built-in Spark functions, with no shuffle or Python UDF. Each text is split into words and lines
once, regardless of how many rules use them. Time complexity is O(n log n) in the text length.
"""

import operator
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.spans import let

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())


class QualityRule(NamedTuple):
    """Inclusive bounds on ``count``, or on the ratio of ``count`` to ``per``.

    Both refer to fields returned by ``compute_text_stats``. Ratios are unreliable for short texts, so the
    rule skips texts with fewer than ``from_words`` words. A ratio of 0/0 passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def is_broken(self, stats: Column) -> Column:
        """Return whether the rule is violated. Uses integer arithmetic so that a value exactly on a bound passes."""

        def compare_to(bound: float) -> Column:
            numerator, denominator = Fraction(str(bound)).as_integer_ratio()
            return (
                stats[self.count] * denominator
                - (stats[self.per] if self.per else 1) * numerator
            )

        too_low = [] if self.at_least is None else [compare_to(self.at_least) < 0]
        too_high = [] if self.at_most is None else [compare_to(self.at_most) > 0]
        return (stats["n_words"] >= self.from_words) & reduce(
            operator.or_, too_low + too_high, F.lit(False)
        )


# Rules that apply to any language with space-delimited words.
BASE_RULES = (
    QualityRule("length", "n_words", at_least=10),
    QualityRule("repeated_words", "n_repeat_words", "n_words", at_most=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule(
        "word_length", "word_chars", "n_words", at_least=3, at_most=12, from_words=30
    ),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.25),
    QualityRule("letters", "n_lettered_words", "n_words", at_least=0.6, from_words=30),
    QualityRule("stop_words", "n_stop_words", "n_words", at_least=0.03, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule(
        "bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9, from_words=50
    ),
    QualityRule(
        "unfinished_lines", "n_ellipsis_lines", "n_lines", at_most=0.3, from_words=50
    ),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add statistics for the full ``text``, its ``broken_rules`` in rule order, and a ``kept`` flag.

    A null or empty text has zero counts and fails the length rule. Rows are evaluated independently and
    are never filtered or deduplicated; empty input returns no rows. Other columns pass through
    unchanged, including nulls, but any with the same name as an added column are overwritten.
    """
    assessment = _evaluate_rules(F.col("text"), rules, stop_words)
    new_cols = docs.select(assessment).schema[0].dataType.names
    return (
        docs.drop(*new_cols)
        .withColumn("kept", assessment)
        .withColumns({name: F.col("kept")[name] for name in new_cols})
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` flags as ``kept``, with all columns unchanged."""
    return docs.filter(_evaluate_rules(F.col("text"), rules, stop_words)["kept"])


def compute_text_stats(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return the statistics available to rules as a struct of longs. Words are split on ASCII whitespace.

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    * ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    * ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence;
    * ``n_lettered_words`` and ``n_stop_words``: words containing a letter, and stop words (case-insensitive);
    * ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier line,
      ``n_bullet_lines`` start with a bullet and ``n_ellipsis_lines`` end with an ellipsis.
    """
    text = F.coalesce(text, F.lit(""))

    def count_matching(values: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(values, predicate))

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lettered_words": count_matching(
                words, lambda word: word.rlike(r"\p{L}")
            ),
            "n_stop_words": count_matching(
                words,
                lambda word: F.lower(word).isin([stop.lower() for stop in stop_words]),
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": count_matching(
                lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": count_matching(
                lines, lambda line: line.rlike(r"(?:\.\.\.|…)\s*+\z")
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(_WORD), 0).alias("words"),
        non_blank_lines.alias("lines"),
    )
    return let(tokenized, lambda fields: build_stats(fields["words"], fields["lines"]))


def _evaluate_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    def apply_rules(stats: Column) -> Column:
        violations = F.array_compact(
            F.array(*(F.when(rule.is_broken(stats), rule.name) for rule in rules))
        )
        return stats.withField(
            "broken_rules", violations.cast("array<string>")
        ).withField("kept", F.size(violations) == 0)

    return let(compute_text_stats(text, stop_words), apply_rules)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, counting overlaps once. Sorting makes duplicates adjacent."""

    def get_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(lengths, F.lit(0), operator.add)

    def count_repeated_words(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        n_covered = let(
            let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_covered
        ).otherwise(0)

    ngrams = F.transform(F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), get_ngram)
    return F.when(
        F.size(words) > _WINDOW_WORDS, let(ngrams, count_repeated_words)
    ).otherwise(0)
