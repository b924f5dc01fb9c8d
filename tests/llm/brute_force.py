"""Brute-force reference implementations, suitable only for small corpora."""

from __future__ import annotations

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

Docs = list[tuple[int | None, str | None]]


def words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def windows(tokens: list, length: int) -> set[tuple]:
    """Return all n-grams of `length` tokens. A shorter, non-empty list yields a single n-gram."""
    return {
        tuple(tokens[start : start + length])
        for start in range(max(len(tokens) - length + 1, bool(tokens)))
    }


def compute_overlaps(docs: Docs, benchmark: Docs, ngram_size: int = 10) -> list[tuple]:
    """Return each document's id, word count, matched word count and matching benchmark item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        for ngram in windows(words(text), ngram_size):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for doc_id, text in docs:
        doc_words, hit_positions, item_ids = words(text), set(), set()
        for length in lengths:
            for start in range(len(doc_words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(doc_words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        results.append(
            (
                doc_id,
                len(doc_words),
                len(hit_positions),
                sorted(str(item) for item in item_ids - {None}),
            )
        )
    return results


def shingles(text: str | None, length: int = 5) -> set[tuple]:
    return windows((text or "").encode().lower().split(), length)


def find_similar_pairs(
    docs: Docs, threshold: Fraction = Fraction(3, 4), length: int = 5
) -> set[tuple[int, int]]:
    sets = [
        (doc_id, ngrams)
        for doc_id, text in docs
        if doc_id is not None and (ngrams := shingles(text, length))
    ]
    return {
        (min(a, b), max(a, b))
        for (a, left), (b, right) in combinations(sets, 2)
        if a != b
        and (shared := len(left & right))
        and Fraction(shared, len(left) + len(right) - shared) >= threshold
    }


def connected_components(edges: set[tuple[int, int]]) -> dict[int, int]:
    """Map each node in `edges` to the smallest node in its connected component."""
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def remove_duplicate_substrings(docs: Docs, length: int = 50) -> list[tuple]:
    """Return each document's id, the byte spans duplicated from documents with smaller ids, and the remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_doc_ids = {}
    for doc_id, data in sorted(
        (doc for doc in encoded if doc[0] is not None), reverse=True
    ):
        min_doc_ids |= dict.fromkeys(
            (data[start : start + length] for start in range(len(data) - length + 1)),
            doc_id,
        )
    results = []
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and min_doc_ids[data[start : start + length]] < doc_id
            ):
                duplicate_mask[start : start + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                remaining,
            )
        )
    return results


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    def passes_luhn(digits: str) -> bool:
        weighted_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return sum(map(int, weighted_digits)) % 10 == 0

    def get_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda s: max(map(int, s.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda s: 12 <= len(get_digits(s)) <= 19 and passes_luhn(get_digits(s)),
        ),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(get_digits(s)) <= 15),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
