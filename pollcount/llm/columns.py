"""Adding computed columns to whole tables, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def add_columns(df: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
                drop: Sequence[str] = ()) -> DataFrame:
    """``df`` with the columns of ``schema`` that ``compute`` makes from each Arrow batch.

    A column of ``df`` with the name of a new one is replaced.  Columns in ``drop``
    reach ``compute`` but not the result.  Rows are neither moved nor reordered.
    """
    new = T._parse_datatype_string(schema)
    kept = [f for f in df.schema.fields if f.name not in {*new.names, *drop}]

    def run(batches):
        for batch in batches:
            arrays = [batch.column(f.name) for f in kept] + list(compute(batch))
            yield pa.RecordBatch.from_arrays(arrays, [f.name for f in kept] + new.names)
            del arrays, batch
            pa.default_memory_pool().release_unused()  # workers live on and share an executor's memory

    return df.mapInArrow(run, T.StructType(kept + new.fields))
