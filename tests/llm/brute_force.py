"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter

from xxhash import xxh64_intdigest


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sliding_windows(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def simhash(text):
    words = split_on_whitespace(ascii_lower(text))
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in sliding_windows(words, 4) or [words]
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_hamming_components(values, max_distance):
    values = set(values)
    return find_connected_components(
        values,
        (
            (a, b)
            for a in values
            for b in values
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def near_duplicate_groups(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    components = find_hamming_components([value for _, value in fingerprints], 4)
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    min_ids = {
        group: min((i for i, value in rows_with_id if value in group), default=None)
        for group in set(components.values())
    }
    return [
        (doc_id, value, min_ids[components[value]]) for doc_id, value in fingerprints
    ]


def remove_repeats(rows, window):
    """Remove duplicate substrings and yield each row's ID, original byte length, removed span count and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    hash_counts = Counter(
        hash(text[pos : pos + window])
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if hash_counts[hash(text[pos : pos + window])] > 1:
                duplicate_mask[pos : pos + window] = b"\1" * window
        remaining_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(text), len(
            re.findall(b"\1+", duplicate_mask)
        ), remaining_bytes


def compute_text_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(sliding_windows(words, 8))
    repeated_positions = {
        pos + i
        for pos, ngram in enumerate(sliding_windows(words, 8))
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_contamination(rows, items, window=13):
    """Yield each row's ID, word count, matched word count, comma-separated benchmark item IDs and contamination flag."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_normalized_words(text)
        for ngram in sliding_windows(words, min(window, len(words))) if words else ():
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split_normalized_words(text), set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for pos, ngram in enumerate(sliding_windows(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(pos, pos + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        joined_ids = ",".join(sorted(str(item_id) for item_id in matched_ids - {None}))
        yield doc_id, len(words), len(hit_positions), joined_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)
