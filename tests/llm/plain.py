"""Naive pure-Python reference implementations of the corpus operators, used to compute expected results."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations, pairwise

BLANKS = " \t\n\x0b\x0c\r"


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right, strict=True)) == 1
    shorter, longer = sorted((left, right), key=len)
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def find_variant_groups(
    words: Iterable[str], min_length: int = 7, dominance: int = 10
) -> list[tuple]:
    """Return (word, form, root, n, n_near, form_n) tuples by comparing all pairs of words."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if n >= 2 and len(word) >= min_length
    }
    neighbors = {word: [] for word in counts}
    for left, right in combinations(counts, 2):
        if is_one_edit_apart(left, right):
            neighbors[left].append(right)
            neighbors[right].append(left)
    top_neighbors = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbors.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def compute_text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    text = text or ""
    words = re.findall(f"[^{BLANKS}]+", text)
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_faults(turns: Sequence[tuple[str, str]]) -> list[str]:
    faults, seen = [], set()
    for role, text in turns:
        last_char = text.rstrip(BLANKS)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
            "": True,
        }
        faults.append(next(filter(checks.get, checks)))
        seen.add((role, text))
    return faults


def find_min_cost_audit(
    turns: Sequence[tuple[str, str]], faults: Sequence[str]
) -> tuple[int, str]:
    """Return the minimum (cost, audit) by dynamic programming, keeping the best edit script per last role initial."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    def select_best_paths(
        candidates: Iterable[tuple[str, int, str]],
    ) -> dict[str, tuple[int, str]]:
        return {
            state: (cost, audit)
            for state, cost, audit in sorted(candidates, reverse=True)
        }

    def extend_with_inserts(paths: dict) -> dict:
        for _ in range(3):
            inserted = [
                (transitions[state][-1], cost + 3, audit + "I")
                for state, (cost, audit) in paths.items()
            ]
            paths = select_best_paths(
                inserted + [(state, *path) for state, path in paths.items()]
            )
        return paths

    paths = extend_with_inserts({"": (0, "")})
    for (role, _), fault in zip(turns, faults, strict=True):
        candidates, penalty = [], 3 * (fault == "truncated")
        for state, (cost, audit) in paths.items():
            candidates.append((state, cost + 4, audit + "D"))
            if fault not in ("blank", "duplicate"):
                candidates.append(
                    (transitions[state][-1], cost + 3 + penalty, audit + "R")
                )
                if role and role[0] in transitions[state]:
                    candidates.append((role[0], cost + penalty, audit + "K"))
        paths = extend_with_inserts(select_best_paths(candidates))
    return min(paths[""], paths["a"])


def apply_audit_edits(
    turns: Sequence[tuple[str, str]], audit: str
) -> list[tuple[str, str]]:
    repaired_turns, turn_iter = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turn_iter)
        expected_role = (
            "assistant"
            if repaired_turns and repaired_turns[-1][0].startswith("u")
            else "user"
        )
        if edit != "D":
            repaired_turns.append((role if edit == "K" else expected_role, text))
    return repaired_turns


def repair(rows: Iterable[tuple[int | None, str, str]]) -> tuple:
    """Repair one conversation's (turn, role, text) rows.

    Return (gaps, blank, duplicate, truncated, illegal, cost, audit, turns).
    """
    rows = sorted(rows, key=lambda row: (row[0] is not None, *row))
    turn_numbers = {turn for turn, *_ in rows if turn is not None}
    turns = [row[1:] for row in rows]
    faults = find_faults(turns)
    cost, audit = find_min_cost_audit(turns, faults)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal = sum(
        role[:1] + next_role[:1] not in ("su", "ua", "au")
        for (role, _), (next_role, _) in pairwise(turns)
    )
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        illegal,
        cost,
        audit,
        apply_audit_edits(turns, audit),
    )
