"""Run a Python function over the rows of each partition as one stream."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from .batches import TYPES

#: A batch is passed on when it has so many rows or so many characters and items.
MOST_ROWS = 4096
MOST_SIZE = 4 << 20


def map_stream(
    df: DataFrame, rows_of: Callable[[Iterator[tuple]], Iterable[tuple]], schema: dict[str, str]
) -> DataFrame:
    """Rows that ``rows_of`` makes from all rows of a partition, given one by one in their order.

    Memory holds one input and one output batch, however many rows there are.
    """
    types = pa.schema([(name, TYPES[kind]) for name, kind in schema.items()])
    sized = [i for i, kind in enumerate(schema.values()) if kind in ("string", "binary") or kind.startswith("array")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows_of(rows(batches)):
            held.append(row)
            size += sum(len(row[i]) for i in sized if row[i] is not None)
            if len(held) == MOST_ROWS or size >= MOST_SIZE:
                yield _batch(held, types)
                held, size = [], 0
        if held:
            yield _batch(held, types)

    return df.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in schema.items()))


def _batch(rows: list[tuple], types: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(column, type=field.type) for column, field in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays(columns, schema=types)
