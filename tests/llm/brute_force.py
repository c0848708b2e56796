"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from math import log


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_text_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_shingle_weights(text: str | None) -> dict[tuple, float]:
    tokens = [word.lower() for word in words(text)]
    counts = Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
    return {shingle: 1 + log(count) for shingle, count in counts.items()}


def probability_jaccard(x: dict, y: dict) -> float:
    pair_counts = Counter((x.get(key, 0), y.get(key, 0)) for key in x.keys() | y.keys())
    return sum(
        count
        / sum(n * max(x_j / x_i, y_j / y_i) for (x_j, y_j), n in pair_counts.items())
        for (x_i, y_i), count in pair_counts.items()
        if x_i and y_i
    )


def classes(texts: dict[int, str | None], threshold: float = 0.8) -> dict[int, int]:
    weights = {doc_id: compute_shingle_weights(text) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in texts}
    for a in texts:
        for b in texts:
            if (
                a < b
                and labels[a] != labels[b]
                and not weights[a].keys().isdisjoint(weights[b])
            ):
                if probability_jaccard(weights[a], weights[b]) >= threshold - 1e-9:
                    low, high = sorted([labels[a], labels[b]])
                    labels = {
                        doc_id: low if label == high else label
                        for doc_id, label in labels.items()
                    }
    return labels


def is_card_number(digits: str) -> bool:
    luhn_terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        14 <= len(digits) <= 19
        and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
    )


def find_plain_pii(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: re.Match) -> str:
        return re.sub("[^0-9]", "", match[0])

    return _find_spans(
        text,
        email=(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ip=(
            r"[0-9]+(\.[0-9]+){3}",
            lambda m: all(int(octet) <= 255 for octet in m[0].split(".")),
        ),
        card=(r"[0-9]([ -]?[0-9])+", lambda m: is_card_number(extract_digits(m))),
        phone=(
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    )


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    return _find_spans(
        text,
        assign=(assignment_pattern, lambda match: len(match[2]) >= 12),
        access=("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
        hex=("[0-9a-f]+", lambda match: len(match[0]) >= 16),
    )


def _find_spans(text: str | None, **detectors) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
