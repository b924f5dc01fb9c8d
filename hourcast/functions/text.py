"""Place name normalization."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
)

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Maps accented lowercase Latin, Greek and Cyrillic letters to their base letters. Letters with a stroke have no
# Unicode decomposition, so they are listed explicitly.
_ACCENT_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0xC0, 0x500), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
} | {"ø": "o", "đ": "d", "ł": "l"}


def trim_name(text: Column | str) -> Column:
    """Trim leading and trailing whitespace; return null if the result is empty."""
    return nullif(btrim(text, lit(WHITE_SPACE)), lit(""))


def normalize_name(text: Column | str) -> Column:
    """Trim and lowercase a name for comparison, preserving accents and internal whitespace."""
    return lower(trim_name(text))


def normalized_words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, stripping accents and punctuation."""
    accent_folded = translate(
        lower(text), "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
    without_diacritics = regexp_replace(
        accent_folded, r"\p{InCombiningDiacriticalMarks}", ""
    )
    return regexp_extract_all(without_diacritics, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
