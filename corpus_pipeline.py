"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes a Spark session, the previous stage's output and the input table folder. Every stage
except the last preserves its input columns, regardless of their names. All stages accept an empty
DataFrame.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///prepared
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from adweave.errors import TableStateError
from adweave.llm.decontamination import remove_contaminated_documents
from adweave.llm.quality_rules import filter_by_quality_rules
from adweave.llm.queries import encode_with_digests, read_table
from adweave.llm.repeats import deduplicate_text
from adweave.llm.simhash import one_per_group
from adweave.storage import Location, WorkFolder, materialize, create_work_folder

log = logging.getLogger(__name__)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return filter_by_quality_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Texts without words form a single group."""
    return one_per_group(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 400 bytes, or 240 bytes with over 50 words, and update `n_chars` if present.

    Documents reduced to whitespace are dropped. Null and short texts are unchanged.
    """
    deduplicated_df = deduplicate_text(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose benchmark phrase overlap reaches 5 percent of words. Texts without words are kept."""
    return remove_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as byte-level BPE `token_ids`, with digests of the ids and decoded text. Null text has no ids."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", drop_junk),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with create_work_folder(spark) as work_folder:
        for _, stage in cleaning_stages:
            docs = work_folder.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline, checkpointing each stage's result to `<output>/<stage name>`.

    Results are committed atomically and completed stages are skipped, so an interrupted job can resume.
    Raises `TableStateError` if `output` was created from a different input folder.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_folder = Location(spark, output)
    input_marker = output_folder / "input.txt"
    input_path = Location(spark, sf_dir).path
    if not input_marker.exists():
        input_marker.write_text(input_path)
    if input_marker.read_text() != input_path:
        raise TableStateError(
            f"{output_folder.path} holds results for {input_marker.read_text()}. Choose a new folder."
        )
    for name, stage in STAGES:
        if not (output_folder / name).exists():
            with WorkFolder(output_folder) as staging_folder:
                stage(spark, docs, sf_dir).write.parquet(staging_folder.path)
                staging_folder.move_to(output_folder / name)
        docs = spark.read.parquet((output_folder / name).literal_path)
        log.info("%d documents are left after %s", docs.count(), name)
    return docs


def main() -> None:
    """Run the pipeline using the session configured by `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for each stage's result; name it again to resume a stopped job",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    run_with_checkpoints(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        args.tables,
        args.output,
    )


if __name__ == "__main__":
    main()
