"""Adding columns that are computed batch by batch on Arrow data."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


#: Rows computed at once, so that long texts do not pile up.
ROWS = 2000


def add_columns(df: DataFrame, columns: str, compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Append the columns (a DDL string) that ``compute`` returns for each batch.

    Columns of the same names are replaced; the others pass through unchanged.
    """
    added = StructType.fromDDL(columns)
    kept = [name for name in df.columns if name not in added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            arrays = [batch.column(name) for name in kept] + [pa.array(x) for x in compute(batch)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *added.names])
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, StructType([*df.select(*kept).schema.fields, *added.fields]))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and where each text starts (and the last ends).

    Null texts have no bytes.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``most`` bytes together; a longer text stands alone."""
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, end
        first = end
