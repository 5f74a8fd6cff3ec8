"""Applying a function on columns of strings to a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def add_computed(df: DataFrame, inputs: list[str], schema: str, compute: Callable[..., list]) -> DataFrame:
    """``df`` without ``inputs`` but with the columns of ``schema``.

    ``compute`` gets a Python list for each input and returns one sequence for each new column.
    """
    kept = [c for c in df.columns if c not in inputs]
    fields = StructType.fromDDL(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type
        for batch in batches:
            columns = batch.columns
            found = compute(*(c.to_pylist() for c in columns[len(kept):]))
            new = [pa.array(v, to_arrow_type(f.dataType)) for v, f in zip(found, fields)]
            yield pa.RecordBatch.from_arrays([*columns[: len(kept)], *new], names=[*kept, *fields.names])

    df = df.select(*kept, *inputs)
    return df.mapInArrow(apply, StructType([*df.schema.fields[: len(kept)], *fields]))
