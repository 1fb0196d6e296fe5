"""Predefined reports over a directory containing the `documents`, `benchmark` and `labels` tables.

Each report applies an operator to the whole corpus and returns one row per document. The output is
reduced to counts and digests, which are cheap to store and compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from adweave.llm.byte_bpe import BytePairCodec, encode_texts
from adweave.llm.columns import total
from adweave.llm.decontamination import find_contamination
from adweave.llm.license_templates import FAMILY_NAME_TEMPLATES, TEMPLATES
from adweave.llm.licenses import with_licenses
from adweave.llm.quality_model import fit_quality_model, score_quality
from adweave.llm.quality_rules import (
    is_too_repetitive,
    is_too_short,
    with_text_counts,
    with_verdicts,
)
from adweave.llm.repeats import (
    remove_duplicate_substrings,
    remove_duplicates_and_mark_passages,
)
from adweave.llm.simhash import find_near_duplicate_groups
from adweave.llm.token_planes import write_token_planes
from adweave.llm.tokenizer_files import FileTokenizer, resolve_tokenizer_path
from adweave.llm.toxicity import fit_toxicity_model, with_toxicity_score
from adweave.llm.training import is_held_out, sample_training_examples
from adweave.storage import create_work_folder

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 1
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token id planes, then read it back and report each document's offset and checksum."""
    folder = create_work_folder(spark)
    tokenizer = FileTokenizer(resolve_tokenizer_path(WORD_TOKENIZER_FILE), by_word=True)
    store = write_token_planes(
        read_table(spark, data_dir, "documents"), folder.path, tokenizer, EOS_TOKEN_ID
    )
    folder.remove_on_exit()
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and the minimum doc_id in its near-duplicate cluster."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte-level BPE token count, with digests of the token ids and decoded text."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode each text, returning `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` and `token_ids`."""
    codec = BytePairCodec.from_file(resolve_tokenizer_path(BYTE_RANKS_FILE))
    return encode_texts(docs, codec, decode=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions one of the three main license families, plus all detected licenses."""
    family_template_ids = [
        TEMPLATES.index(template) for template in FAMILY_NAME_TEMPLATES
    ]
    licenses_df = with_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(family_template_ids)),
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text counts, whether it is too short or repetitive, and whether it passes all rules."""
    counts_df = with_text_counts(
        with_verdicts(read_table(spark, data_dir, "documents"))
    )
    base_failed = is_too_short(col("n_words")) | is_too_repetitive(
        col("n_repeat_words"), col("n_words")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return counts_df.select(
        "doc_id", *count_columns, base_failed.alias("base_failed"), "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being toxic, using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        sample_training_examples(docs, read_table(spark, data_dir, "labels"), "toxic")
    )
    return with_toxicity_score(docs, model).select(
        _prediction_columns(TOXICITY_THRESHOLD)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, with a digest of the remainder."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        _removal_columns()
    )


def repeated_bytes_and_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend `repeated_passages` with duplicate coverage that also counts shorter passages of over 50 words."""
    marked_df = remove_duplicates_and_mark_passages(
        read_table(spark, data_dir, "documents")
    )
    n_passage_bytes = total(
        transform("passages", lambda passage: passage["stop"] - passage["start"])
    )
    return marked_df.select(
        *_removal_columns(),
        (size("passages") > 0).alias("has_passage"),
        n_passage_bytes.alias("n_passage_bytes"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being high quality, using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        sample_training_examples(docs, read_table(spark, data_dir, "labels"), "quality")
    )
    return score_quality(docs, model).select(_prediction_columns(QUALITY_THRESHOLD))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, a digest of the matched items, and a contamination flag."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _removal_columns() -> list[Column]:
    return [
        col("doc_id"),
        col("n_bytes"),
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    ]


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        col("doc_id"),
        is_held_out().alias("held_out"),
        col("score"),
        predicted.alias("predicted"),
    ]
