"""Near-duplicate detection with SimHash, based on Charikar (2002) and Manku, Jain and Das Sarma (2007)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, row_number, struct, xxhash64
from xxhash import xxh64_intdigest

from adweave.errors import SettingsError
from adweave.llm.arrays import TextBatch
from adweave.llm.columns import columns_except, document_key
from adweave.llm.pigeonhole import FINGERPRINT_BITS, find_spanning_edges
from adweave.llm.tasks import map_texts
from adweave.operators.components import compute_component_labels
from adweave.storage import materialize, create_work_folder

SEED = 42
HASHES_PER_STEP = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words, and the maximum Hamming distance between near-duplicate fingerprints."""

    shingle_words: int = 4
    max_distance: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < FINGERPRINT_BITS:
            raise SettingsError(
                f"A shingle needs a word, and the distance must be from 0 to {FINGERPRINT_BITS - 1}."
            )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 4, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `carry` columns and a 64-bit SimHash `fingerprint` for each row.

    Text is lowercased (A to Z only) and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, so ties give 0. A text with fewer than `shingle_words`
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(
        docs, partial(_fingerprint_batch, shingle_words), "fingerprint long", carry
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum doc_id in its connected component).

    Null and empty texts have fingerprint 0 and are matched like any other; long texts are not truncated.
    All rows are returned, including duplicates. Sharing an id does not link rows, and a group with only null
    ids has a null `component_id`. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(docs, config).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def one_per_group(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with all columns unchanged.

    The row with the minimum doc_id is kept, with ties broken by hashes of the text and the other
    columns. The rows are shuffled once, after map-side deduplication.
    """
    min_id_rows = _assign_components(docs, config).filter(
        equal_null("key.doc_id", "component_id")
    )
    representatives = min_id_rows.groupBy("label", "key.doc_id").agg(
        F.min("key.text_hash").alias("text_hash")
    )

    tiebreaker = xxhash64(
        struct(col("text").isNull(), *columns_except(docs.columns, ["text"])).cast(
            "string"
        )
    )
    keyed = docs.select(
        document_key().alias("key"), tiebreaker.alias("tie"), struct("*").alias("row")
    )
    ranked = keyed.withColumn(
        "copy", row_number().over(Window.partitionBy("key").orderBy("tie"))
    )
    representative_keys = representatives.select(
        struct("doc_id", "text_hash").alias("key")
    )
    return (
        ranked.filter(col("copy") == 1).join(representative_keys, "key").select("row.*")
    )


def _assign_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's `key`, `fingerprint`, `label` and `component_id`. Only distinct fingerprints are searched."""
    keyed = docs.select(document_key().alias("key"), "text")
    fingerprints = materialize(
        compute_fingerprints(keyed, config.shingle_words, ["key"])
    )
    with create_work_folder(docs.sparkSession) as work_folder:
        nodes = work_folder.keep(
            fingerprints.groupBy("fingerprint").agg(F.min("key.doc_id").alias("doc_id"))
        )
        labels = compute_component_labels(
            find_spanning_edges(nodes.select("fingerprint"), config.max_distance)
        )
        labelled = work_folder.keep(
            nodes.join(
                labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
            )
        )
        connected = labelled.filter(col("label").isNotNull())
        isolated = labelled.filter(col("label").isNull())
        min_doc_ids = work_folder.keep(
            connected.groupBy("label").agg(F.min("doc_id").alias("doc_id"))
        )
        assignments = (
            connected.drop("doc_id")
            .join(min_doc_ids, "label")
            .unionByName(isolated.withColumn("label", col("fingerprint")))
        )
        components = materialize(
            assignments.withColumnRenamed("doc_id", "component_id")
        )
    return fingerprints.join(components, "fingerprint")


def _fingerprint_batch(shingle_words: int, texts: TextBatch) -> list[np.ndarray]:
    bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(texts):
        hashes = np.fromiter(
            map(xxh64_intdigest, _iter_shingles(text, shingle_words), repeat(SEED)),
            "<u8",
        )
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), HASHES_PER_STEP):
            hash_bits = np.unpackbits(
                hashes[start : start + HASHES_PER_STEP].view(np.uint8),
                bitorder="little",
            )
            bit_counts += hash_bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
        bits[row] = 2 * bit_counts > len(hashes)
    return [np.packbits(bits, bitorder="little").view("<i8")]


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = text.lower().split()
    return map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ),
            strict=False,
        ),
    )
