"""Running Python over a text column in Arrow batches, and keys for rows.

Work on texts that Spark's own functions cannot express runs inside tasks, a
batch of rows at a time. Only the columns a caller names travel with the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

TextWork = Callable[[list], Sequence[Sequence]]


def map_texts(df: DataFrame, keep: Sequence[str], text: str, result: str,
              start: Callable[[], TextWork]) -> DataFrame:
    """``keep...`` and the columns of the DDL string ``result`` for every row.

    ``start`` runs once per task and returns the function that turns a list of
    texts (None where NULL) into one list of values per result column. Rows
    keep their order and number, so nothing is shuffled.
    """
    rows = df.select(*keep, F.col(text).cast("string").alias("the text"))
    fields = T.StructType.fromDDL(result).fields
    schema = T.StructType([*rows.schema.fields[:-1], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, made = start(), to_arrow_schema(T.StructType(fields))
        for batch in batches:
            columns = work(batch.column(batch.num_columns - 1).to_pylist())
            arrays = [pa.array(c, type=f.type) for c, f in zip(columns, made, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=schema.names)

    return rows.mapInArrow(run, schema)
