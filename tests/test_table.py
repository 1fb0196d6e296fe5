from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

from adweave.errors import DuplicateKeyError, SettingsError, TableStateError
from adweave.sinks import PartitionedTable
from adweave.storage import Location
from tests.rows import to_multiset, day, get_parquet_mtimes

SCHEMA = "date date, id bigint, note string"
STORED = [
    (day(0), 1, "old"),
    (day(0), None, "old"),
    (day(1), 1, "old"),
    (day(1), 2, "old"),
    (None, 1, "old"),
]
INCOMING = [(day(0), None, "new"), (None, 1, "new"), (day(2), 1, "new")]
MERGED = dict.fromkeys([STORED[0], STORED[2], STORED[3], *INCOMING], 1)


@pytest.fixture
def table_at(spark):
    def make_table(path, key=("date", "id"), table_cls=PartitionedTable):
        return table_cls(
            Location(spark, path),
            StructType.fromDDL(SCHEMA),
            key=key,
            cluster_by=["id"],
        )

    return make_table


@pytest.fixture
def table(spark, table_at, tmp_path):
    seeded_table = table_at(tmp_path / "table")
    seeded_table.replace(spark.createDataFrame(STORED, SCHEMA))
    return seeded_table


def files(table, partition="*"):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(table.location.url_path).glob(f"date={partition}/*.parquet")
    }


def test_upsert_matches_null_keys_and_skips_unaffected_partitions(
    spark, table, tmp_path
):
    unaffected_mtimes = files(table, day(1))
    for _ in range(2):
        assert table.upsert(spark.createDataFrame(INCOMING, SCHEMA)) == 3
        assert to_multiset(table.read()) == MERGED
    assert files(table, day(1)) == unaffected_mtimes
    assert not list((tmp_path / "_staging" / "table").iterdir())


def test_empty_upsert_writes_nothing(spark, table):
    before = files(table)
    assert table.upsert(spark.createDataFrame([], SCHEMA)) == 0
    assert files(table) == before


@pytest.mark.parametrize("write", [PartitionedTable.upsert, PartitionedTable.replace])
def test_duplicate_key_is_rejected_before_writing(spark, table, write):
    before = files(table)
    with pytest.raises(DuplicateKeyError, match="'id': None"):
        write(
            table, spark.createDataFrame([*INCOMING, (day(0), None, "again")], SCHEMA)
        )
    assert files(table) == before
    assert table.recover() is None


def test_replace_drops_stale_partitions_and_can_read_from_same_table(table):
    table.replace(table.read([day(1), None]))
    assert to_multiset(table.read()) == dict.fromkeys(STORED[2:], 1)


def test_table_exists_after_empty_write(spark, table_at, tmp_path):
    table = table_at(tmp_path / "new")
    assert not table.exists() and table.read().count() == 0
    table.replace(spark.createDataFrame([], SCHEMA))
    assert table.exists() and table.read().columns == ["date", "id", "note"]


def test_replace_rejects_folder_with_unrelated_files(spark, table_at, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(TableStateError, match="notes.txt"):
        table_at(tmp_path).replace(spark.createDataFrame(STORED, SCHEMA))
    assert (tmp_path / "notes.txt").exists()


def test_upsert_requires_key(table, table_at):
    with pytest.raises(SettingsError, match="no key"):
        table_at(table.location.path, key=()).upsert(table.read())


def test_initial_load_with_duplicate_key_creates_no_table(spark, table_at, tmp_path):
    table = table_at(tmp_path / "new")
    with pytest.raises(DuplicateKeyError):
        table.replace(spark.createDataFrame(STORED * 2, SCHEMA))
    assert not table.exists() and not list(tmp_path.rglob("*.parquet"))


def test_upsert_moves_rows_between_string_partitions_without_leaving_stale_rows(
    spark, tmp_path
):
    notes = [
        "",
        None,
        "007",
        "7",
        "us",
        "US",
        " a+b ",
        "é/%41*=",
        "~",
        "__HIVE_DEFAULT_PARTITION__",
        "shared",
    ]
    unchanged = [(day(0), -1, "quiet"), (None, -2, "shared")]
    rows = [(day(0), row_id, note) for row_id, note in enumerate(notes)]
    schema = StructType.fromDDL(SCHEMA)
    table = PartitionedTable(
        Location(spark, tmp_path / "table"),
        schema,
        key=["date", "id"],
        partition_by="note",
    )
    table.replace(spark.createDataFrame(rows + unchanged, SCHEMA))
    assert to_multiset(table.read()) == dict.fromkeys(rows + unchanged, 1)

    moved = [(date, row_id, "new") for date, row_id, _ in rows]
    unaffected_mtimes = get_parquet_mtimes(table.location / "note=quiet")
    for _ in range(2):
        table.upsert(spark.createDataFrame(moved, SCHEMA))
        assert to_multiset(table.read()) == dict.fromkeys(moved + unchanged, 1)
    table.upsert(spark.createDataFrame(rows, SCHEMA))
    assert to_multiset(table.read()) == dict.fromkeys(rows + unchanged, 1)
    assert (
        unaffected_mtimes
        and get_parquet_mtimes(table.location / "note=quiet") == unaffected_mtimes
    )


def test_read_greatest_finds_max_value_in_any_partition(spark, table):
    table.upsert(spark.createDataFrame([(day(0), 9, "new")], SCHEMA))
    assert to_multiset(table.read_greatest("id"), "id") == {(2,): 1, (9,): 1}


def test_append_does_not_rewrite_existing_files(spark, table):
    before = files(table)
    table.append(spark.createDataFrame([INCOMING[2]], SCHEMA))
    assert to_multiset(table.read()) == dict.fromkeys([*STORED, INCOMING[2]], 1)
    assert before.items() <= files(table).items()


def test_large_partition_is_split_into_sorted_files_with_disjoint_ranges(
    spark, table_at, tmp_path
):
    table = table_at(tmp_path / "table")
    table.replace(
        spark.range(8000).withColumns(
            {"date": lit(day(0)), "id": xxhash64("id"), "note": lit("")}
        )
    )
    ids_per_file = sorted(
        pq.ParquetFile(path).read()["id"].to_pylist() for path in files(table)
    )
    assert len(ids_per_file) > 1 and all(ids == sorted(ids) for ids in ids_per_file)
    assert all(
        prev_ids[-1] < next_ids[0] for prev_ids, next_ids in pairwise(ids_per_file)
    )


def test_duplicate_rows_are_distributed_across_files(spark, table_at, tmp_path):
    table = table_at(tmp_path / "table", key=())
    table.replace(
        spark.range(8000).withColumns(
            {"date": lit(day(0)), "id": lit(1), "note": lit("")}
        )
    )
    row_counts = [pq.ParquetFile(path).metadata.num_rows for path in files(table)]
    assert sum(row_counts) == 8000 and max(row_counts) < 2000


class CrashDuringSwap(PartitionedTable):
    """Simulate a crash during a partition swap that leaves the affected partitions without their existing rows."""

    def _overwrite(self, df, whole_table):
        super()._overwrite(df.filter("note = 'new' AND id IS NULL"), whole_table)
        raise OSError("lost the cluster")


def test_recovers_interrupted_write_from_staged_data(spark, table, table_at):
    failing_table = table_at(table.location.path, table_cls=CrashDuringSwap)
    with pytest.raises(OSError, match="lost the cluster"):
        failing_table.upsert(spark.createDataFrame(INCOMING, SCHEMA), {"run": "x"})
    assert STORED[0] not in to_multiset(table.read())
    with pytest.raises(TableStateError, match="unfinished"):
        table.upsert(spark.createDataFrame(INCOMING, SCHEMA))

    assert table.recover() == {"run": "x", "rows": 3}
    assert to_multiset(table.read()) == MERGED
    assert table.recover() is None
