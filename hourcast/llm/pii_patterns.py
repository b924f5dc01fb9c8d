"""Regexes for fixed-format PII: email addresses, IPv4 addresses, card numbers and international phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class PiiPattern(NamedTuple):
    """A PII regex with a prefilter and a validator.

    Texts that do not match `hint` are skipped. Matches that fail `is_valid` are dropped, not retried.
    """

    kind: str
    hint: re.Pattern
    expression: re.Pattern
    is_valid: Callable[[str], bool]


def _digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ipv4_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(match: str) -> bool:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""
    digits = _digits(match)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0


_DIGIT = re.compile("[0-9]")

# The email regex also consumes runs with no domain, and the IP regex only matches at the start of a digit run.
# Retrying from every character would find the same matches, but in time quadratic in the run length.
PATTERNS = (
    PiiPattern(
        "email",
        re.compile("@"),
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
        lambda match: "@" in match,
    ),
    PiiPattern(
        "ip", _DIGIT, re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ipv4_address
    ),
    PiiPattern("card", _DIGIT, re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    PiiPattern(
        "phone",
        _DIGIT,
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_digits(match)) <= 15,
    ),
)
KINDS = tuple(pattern.kind for pattern in PATTERNS)


def find_pii_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for valid matches, grouped by kind and leftmost non-overlapping within each kind."""
    matched_hints = {
        hint for hint in {pattern.hint for pattern in PATTERNS} if hint.search(text)
    }
    for kind, hint, regex, is_valid in PATTERNS:
        if hint in matched_hints:
            yield from (
                (kind, *match.span())
                for match in regex.finditer(text)
                if is_valid(match[0])
            )
