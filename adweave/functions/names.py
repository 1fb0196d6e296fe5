"""Helpers for matching, parsing and quoting table names."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, split_part

from adweave.settings import NameTag


def name_matches(table_name: Column, pattern: str) -> Column:
    """Check whether the full table name matches a SQL LIKE pattern, ignoring case."""
    return lower(table_name).like(pattern.lower())


def extract_name_tag(table_name: Column, tag: NameTag) -> Column:
    """Extract the brand or store token from a table name, preserving case. Return '' if it is missing."""
    if not tag.from_table_name:
        return lit(tag.default)
    part_number = tag.position + 1 if tag.position >= 0 else tag.position
    return split_part(table_name, lit("_"), lit(part_number))


def quote_identifier(*parts: str) -> str:
    """Build a qualified SQL identifier, quoting and escaping each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
