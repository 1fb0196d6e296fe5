import pytest
from pyspark.sql.functions import assert_true, col, length

import corpus_pipeline
from adweave.errors import TableStateError
from adweave.llm.byte_bpe import BytePairCodec, decode_ids
from adweave.llm.chat import chat_windows
from adweave.llm.licenses import with_licenses
from adweave.llm.quality_rules import with_verdicts
from adweave.llm.queries import BYTE_RANKS_FILE, read_table
from adweave.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text("question", 30)
CONFLICTING_COLUMNS = (
    "kept",
    "fingerprint",
    "spans",
    "kept_text",
    "contaminated",
    "token_ids",
    "decoded",
)


def write_corpus(spark, data_dir, rows):
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", length("text").cast("long")),
        *CONFLICTING_COLUMNS,
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    documents(spark, [(1, QUESTION)]).toDF("item_id", "text").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean = generate_text(1, 200)
    original = generate_text(2, 3_000)
    passage = generate_text(3, 100)
    low_overlap_text = generate_text(8, 2_000) + QUESTION
    rows = [(1, clean), (2, None), (3, "too short"), (4, clean.upper())]
    rows += [(5, original), (6, original), (7, original + " more")]
    rows += [
        (8, f"{generate_text(4, 300)}({passage})"),
        (9, f"{generate_text(5, 300)}[{passage}]"),
    ]
    rows += [(10, generate_text(7, 100) + QUESTION), (11, low_overlap_text)]
    encoded_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    decoded_rows = decode_ids(
        encoded_df, BytePairCodec.from_file(resolve_tokenizer_path(BYTE_RANKS_FILE))
    ).collect()
    expected = [
        (1, clean),
        (5, original),
        (8, f"{generate_text(4, 300)}()"),
        (9, f"{generate_text(5, 300)}[]"),
        (11, low_overlap_text),
    ]
    assert to_multiset(
        (row.doc_id, row.decoded.decode()) for row in decoded_rows
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("number", "kept"), [(0, 6), (1, 10), (2, 10), (3, 14), (4, 14)]
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, number, kept):
    data_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS)
    docs, (_, stage) = (
        read_table(spark, data_dir, "documents"),
        corpus_pipeline.STAGES[number],
    )
    result_df = stage(spark, docs, data_dir)
    rows = result_df.collect()
    assert len(rows) == kept
    if stage is not corpus_pipeline.encode:
        assert result_df.dtypes == docs.dtypes
        assert all(
            row[name] == "theirs" for row in rows for name in CONFLICTING_COLUMNS
        )
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )


def test_failed_job_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    def failing_stage(spark, docs, sf_dir):
        return docs.where(assert_true(col("doc_id") < 0, "stopped on purpose").isNull())

    def run_stages(first_stage, second_stage, data_dir):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return corpus_pipeline.run_with_checkpoints(
            spark, data_dir, str(tmp_path / "output")
        )

    data_dir = write_corpus(
        spark, tmp_path, [(1, generate_text(1, 200)), (2, "too short")]
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        run_stages(corpus_pipeline.drop_junk, failing_stage, data_dir)
    assert [
        entry.name for entry in (tmp_path / "output").iterdir() if entry.is_dir()
    ] == ["first"]
    assert to_multiset(
        run_stages(failing_stage, corpus_pipeline.encode, data_dir).select("doc_id")
    ) == to_multiset([(1,)])
    with pytest.raises(TableStateError, match="Choose a new folder"):
        run_stages(
            failing_stage, failing_stage, write_corpus(spark, tmp_path / "other", [])
        )


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (with_verdicts, "documents"),
        (with_licenses, "documents"),
        (chat_windows, "conversations"),
    ],
)
def test_native_operators_use_no_python_udfs(
    spark, sample_dir, capsys, operator, table
):
    operator(read_table(spark, sample_dir, table)).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    assert ("Exchange" in plan) == (operator is chat_windows)
