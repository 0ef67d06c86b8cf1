"""Adding columns computed on Arrow batches, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketlens.llm.shipping import ship_package

SLICE_BYTES = 8 << 20
# For work that takes many times the room of its input, as token ids do.
SMALL_SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that ``column``, of texts or lists, holds at most ``limit``
    bytes in each part (8 for a list item); a single larger row stays whole."""
    values = batch.column(column)
    if not len(batch):
        return
    offsets = np.frombuffer(values.buffers()[1], np.int64 if "large" in str(values.type) else np.int32)
    offsets = offsets[values.offset:values.offset + len(values) + 1].astype(np.int64)
    if pa.types.is_list(values.type):
        offsets *= 8
    start = 0
    while start < len(batch):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), len(batch))
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(df: DataFrame, column: str, added: StructType,
                open_task: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
                limit: int = SLICE_BYTES) -> DataFrame:
    """``df`` with the columns ``added``, computed from slices of its rows.

    ``open_task`` runs once per task and returns the function that gives the
    added columns of one slice. Columns of ``df`` that have the name of an
    added one (in any case) are replaced.
    """
    taken = {name.lower() for name in added.names}
    kept = [name for name in df.columns if name.lower() not in taken]
    schema = StructType([df.schema[name] for name in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = open_task()
        for batch in batches:
            for part in slices(batch, column, limit):
                columns = [part.column(name) for name in kept] + compute(part)
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *added.names])

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def int_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                    pa.array(values.astype(np.int32, copy=False)))


def list_parts(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(items, offsets starting at 0) of a list column; null lists are empty."""
    if lists.null_count:
        lists = pa.array([x or [] for x in lists.to_pylist()], lists.type)
    offsets = np.asarray(lists.offsets).astype(np.int64)
    items = lists.values.slice(int(offsets[0]), int(offsets[-1] - offsets[0]))
    return np.asarray(items.fill_null(0) if items.null_count else items), offsets - offsets[0]
