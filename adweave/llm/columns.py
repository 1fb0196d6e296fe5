"""Column expressions shared by the corpus operators."""

import json
import re
import string
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collate,
    from_json,
    inline,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
LOWERCASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Java regex uses one lookup table for individually listed characters, but tests ranges one by one, which is far slower.
_WORD_DELIMITERS = "".join(
    rf"\x{code:02X}"
    for code in range(128)
    if not re.match(LOWERCASE_WORD_PATTERN, chr(code))
)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split `text` on ASCII whitespace into non-empty tokens."""
    return regexp_extract_all(text, lit(NON_WHITESPACE_PATTERN), 0)


def extract_lowercase_words(
    text: Column, vocabulary: Iterable[str] | None = None
) -> Column:
    """Extract runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z.

    Pass `vocabulary` if the words are only counted and compared against it. If it is all ASCII, non-ASCII
    letters are lowercased too, which is much cheaper and does not affect counts or comparisons.
    """
    if vocabulary is not None and all(word.isascii() for word in vocabulary):
        # The Kelvin sign is the only non-ASCII character that lowercases to plain ASCII.
        # The collation makes lowercasing independent of the executor's locale.
        sanitized = replace(
            text, lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}")
        )
        lowercased = collate(lower(collate(sanitized, "UNICODE")), "UTF8_BINARY")
    else:
        lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(f"[^{_WORD_DELIMITERS}]+"), 0)


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same `doc_id`.

    The key is cast to the type it has when read from storage, so joins with stored keys preserve partitioning.
    """
    return struct("doc_id", xxhash64(text_or_empty())).cast(DOCUMENT_KEY_TYPE)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of type `data_type`."""
    return from_json(lit(json.dumps(value)), data_type)


def columns_except(names: Iterable[str], excluded: Iterable[str]) -> list[Column]:
    """Return backtick-quoted columns for the `names` not in `excluded`, compared case-insensitively as in Spark."""
    excluded_lower = {name.lower() for name in excluded}
    return [
        col(f"`{name.replace('`', '``')}`")
        for name in names
        if name.lower() not in excluded_lower
    ]


def with_struct_fields(
    docs: DataFrame, struct_column: Column, fields: Sequence[str]
) -> DataFrame:
    """Add a struct's `fields` as columns. The struct is evaluated once per row, regardless of downstream filters."""
    return docs.select(
        *columns_except(docs.columns, fields),
        inline(array(struct_column)).alias(*fields),
    )
