"""Arrow batch utilities for the steps that run in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays take about 20x the size of the input text, so tasks process it in blocks.
BLOCK_BYTES = 4 << 20


def iter_blocks(
    batch: pa.RecordBatch, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about `block_bytes` in their `text` column, without splitting a row."""
    sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
    starts = run_starts((np.cumsum(sizes) - sizes) // block_bytes)
    for start, count in zip(starts, np.diff(starts, append=len(batch))):
        yield batch.slice(start, count)


def map_texts(
    func: Callable[..., Sequence], schema: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply `func` to blocks of the columns as Arrow arrays. It must return one value per row."""
    return_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)
    names = ["text", *(f"argument_{i}" for i in range(len(extra_cols)))]

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_blocks(pa.RecordBatch.from_struct_array(batch)):
                yield pa.array(func(*block.columns), arrow_type)

    arguments = struct(
        *(column.alias(name) for column, name in zip((text, *extra_cols), names))
    )
    return arrow_udf(process_batches, return_type)(arguments)


def map_groups(groups: GroupedData, func: Callable, schema: str, *args) -> DataFrame:
    """Call `func(*args, group)` on each group. The caller must keep group sizes bounded."""

    def process_group(group: pa.Table) -> pa.Table:
        return func(*args, group)

    return groups.applyInArrow(process_group, schema)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values across all key arrays."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def nest(
    row_idx: np.ndarray, n_rows: int, values: Mapping[str, np.ndarray]
) -> dict[str, pa.Array]:
    """Group flat values into list columns of `n_rows` rows. Values must be sorted by `row_idx`."""
    offsets = np.searchsorted(row_idx, np.arange(n_rows + 1)).astype(np.int32)
    return {
        name: pa.ListArray.from_arrays(offsets, flat) for name, flat in values.items()
    }


def unnest(table: pa.Table, columns: Sequence[str]) -> pd.DataFrame:
    """Explode list columns of equal shape, adding each element's source index as `row`."""
    lengths = pc.list_value_length(table[columns[0]]).to_numpy()
    flat = {name: pc.list_flatten(table[name]).to_numpy() for name in columns}
    return pd.DataFrame(
        {"row": np.repeat(np.arange(len(table)), lengths), **flat}, copy=False
    )
