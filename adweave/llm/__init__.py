"""Prepare text corpora for language model training: filtering, deduplication, formatting and tokenisation.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless noted otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each row is a separate document, even if its `doc_id` is null or duplicated.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. Output columns overwrite passthrough columns with the same name.
"""
