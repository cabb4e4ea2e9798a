"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendlake.sources.tables import work_dir


def unused_name(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no column in ``taken`` has it (letter case ignored)."""
    seen = {c.lower() for c in taken}
    while name.lower() in seen:
        name += "_"
    return name


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what is worked out for a batch of texts stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def utf8_texts(column: pa.Array) -> list[bytes | None]:
    """The values of an Arrow string column as UTF-8 bytes, without decoding them."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def replace_column(batch: pa.RecordBatch, name: str, values: list) -> pa.RecordBatch:
    """``batch`` with the values of one column exchanged and everything else as it was."""
    i = batch.schema.get_field_index(name)
    return batch.set_column(i, batch.schema.field(i), pa.array(values, batch.schema.field(i).type))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` saved in the shared checkpoint folder and read from there.

    Later steps do not repeat the work before it, and a lost executor costs
    nothing but the blocks it was reading.  The session's own checkpoint
    folder is used; one beside the warehouse is set only if it has none.
    """
    spark: SparkSession = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark))
    return df.checkpoint()
