"""Text normalisation for comparing IDs and titles."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    translate,
)

# Map each accented lowercase Latin letter to its base letter.
_LATIN = map(chr, (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)))
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in _LATIN
    if letter.islower()
}
_ACCENT_MAP = {letter: base for letter, base in _BASE_LETTERS.items() if letter != base}


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_text(text: Column) -> Column:
    """Lowercase `text` and strip Latin accents."""
    unaccented = translate(
        lower(text), "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
    return regexp_replace(unaccented, r"\p{InCombiningDiacriticalMarks}", "")


def word_set(text: Column) -> Column:
    """Return all distinct words in `text`, sorted, lowercased and stripped of Latin accents and punctuation."""
    return sort_array(
        array_distinct(
            regexp_extract_all(normalize_text(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        )
    )
