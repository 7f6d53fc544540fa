"""Run a Python function over texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


#: Arrow types by their names in a Spark schema.
TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def map_batches(
    df: DataFrame,
    rows_of: Callable[[dict[str, list]], Iterable[tuple]],
    schema: dict[str, str],
    at_once: int | None = None,
) -> DataFrame:
    """Rows that ``rows_of`` makes from each batch's columns, given as lists.

    Rows are passed on in batches of a few thousand, so an input batch may give
    any number of them. With ``at_once``, only so many input rows are turned
    into Python objects at a time.
    """

    types = pa.schema([(name, TYPES[kind]) for name, kind in schema.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _parts(whole, at_once or whole.num_rows)):
            columns = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            rows: list[tuple] = []
            for row in rows_of(columns):
                rows.append(row)
                if len(rows) == 4096:
                    yield _batch(rows, types)
                    rows = []
            if rows:
                yield _batch(rows, types)

    return df.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in schema.items()))


def _parts(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, max(1, rows)):
        yield batch.slice(start, rows)


def _batch(rows: list[tuple], types: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, type=field.type) for column, field in zip(zip(*rows), types)], schema=types
    )
