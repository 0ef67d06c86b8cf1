"""Checksums of token-id lists."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.llm.arrow_columns import SMALL_SLICE_BYTES, add_columns, list_parts


def crc32_of_ids(df: DataFrame, ids: str = "token_ids", checksum: str = "ids_crc32") -> DataFrame:
    """Add the CRC-32 of each list as little-endian unsigned 32-bit integers;
    a null list counts as an empty one."""

    def compute(rows: pa.RecordBatch) -> list[pa.Array]:
        flat, at = list_parts(rows.column(ids))
        data, bounds = memoryview(flat.astype("<u4").tobytes()), (at * 4).tolist()
        found = [zlib.crc32(data[a:b]) for a, b in zip(bounds, bounds[1:])]
        return [pa.array(np.array(found, np.int64))]

    return add_columns(df, ids, StructType([StructField(checksum, LongType())]), lambda: compute,
                       SMALL_SLICE_BYTES)
