"""Helpers for running vectorized code on executors over Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adweave.llm.arrays import TextBatch, iter_blocks
from adweave.llm.columns import columns_except, text_or_empty
from adweave.storage import create_work_folder

BATCH_BYTES = 2 << 20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the package source to the executors once per SparkContext, so it need not be installed there."""
    package_dir = Path(__file__).parent.parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    work_folder = create_work_folder(spark)
    zip_file = work_folder / f"{work_folder.name}.zip"
    zip_file.write_bytes(buffer.getvalue())
    work_folder.remove_on_exit()
    spark.sparkContext.addPyFile(zip_file.path)
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `work` with `mapInArrow`, converting each list of columns it yields to a record batch matching `schema`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    ship_library(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty and replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(text_or_empty()).cast("binary")


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[TextBatch, list[pa.Array]]]:
    """Yield (texts, other columns) in slices of about `batch_bytes`. The first input column must be `text_bytes`."""
    for batch in batches:
        for row_slice in iter_blocks(
            TextBatch.from_arrow(batch.column(0)).offsets, batch_bytes
        ):
            texts, *other_columns = batch[row_slice].columns
            yield TextBatch.from_arrow(texts), other_columns


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], group_column: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of `batch_size` rows, extending each to the next change in the integer `group_column`."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        boundaries = np.flatnonzero(np.diff(buffer[group_column].to_numpy())) + 1
        start = 0
        while (boundary_index := np.searchsorted(boundaries, start + batch_size)) < len(
            boundaries
        ):
            yield buffer[start : boundaries[boundary_index]]
            start = boundaries[boundary_index]
        buffer = buffer[start:]
    if buffer:
        yield buffer


def map_texts(
    docs: DataFrame,
    work: Callable[..., Sequence],
    schema: str,
    carry: Sequence[str],
    inputs: Sequence[Column] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Pass through the `carry` columns and append the `schema` columns computed by `work(texts, *inputs)`.

    Does not shuffle. Task memory scales with `batch_bytes` or the longest text, not with partition size.
    """
    result_schema = StructType.fromDDL(schema)
    passthrough_columns = columns_except(carry, result_schema.names)
    n_inputs = len(inputs)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for texts, other_columns in iter_text_batches(batches, batch_bytes):
            yield [*other_columns[n_inputs:], *work(texts, *other_columns[:n_inputs])]

    projection = [
        column.alias(f"_{index}")
        for index, column in enumerate([text_bytes(), *inputs, *passthrough_columns])
    ]
    return map_batches(
        docs.select(projection),
        process_partition,
        StructType([*docs.select(passthrough_columns).schema, *result_schema]),
    )


def sum_counts(
    rows: DataFrame,
    count_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `count_batch` to every batch of `rows` and sum the resulting arrays of fixed `shape`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = sum(map(count_batch, batches), np.zeros(shape, np.int64)).ravel()
        nonzero_indices = np.flatnonzero(counts)
        yield [nonzero_indices, counts[nonzero_indices]]

    sparse_totals = (
        map_batches(rows, count_partition, "place long, n long")
        .groupBy("place")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[sparse_totals["place"].to_numpy()] = sparse_totals["n"].to_numpy()
    return totals
