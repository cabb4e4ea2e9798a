"""Audit log of a cleaning run: ordered entries of (step, function, action, count).

Counts are taken from one aggregate row per input and turned into log rows
with ``inline``, so building the log adds one scan per input rather than one
per entry.  Each entry carries an explicit ``step`` ordinal, since Spark
keeps no row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("step", T.LongType(), False),
        T.StructField("function_name", T.StringType(), False),
        T.StructField("action", T.StringType(), False),
        T.StructField("records_effected", T.LongType(), False),
    ]
)


@dataclass(frozen=True)
class AuditEntry:
    """One log entry whose count is the column ``metric`` of a metrics row."""

    step: int
    function_name: str
    action: str
    metric: str


def audit_entries(metrics: DataFrame, entries: Sequence[AuditEntry]) -> DataFrame:
    """Turn a one-row metrics frame into one log row per entry; counts never null."""
    rows = [
        F.struct(
            F.lit(e.step).cast("long").alias("step"),
            F.lit(e.function_name).alias("function_name"),
            F.lit(e.action).alias("action"),
            F.coalesce(F.col(e.metric).cast("long"), F.lit(0).cast("long")).alias("records_effected"),
        )
        for e in entries
    ]
    return metrics.select(F.inline(F.array(*rows)))


def literal_entries(spark: SparkSession, rows: Sequence[tuple[int, str, str, int]]) -> DataFrame:
    """Log rows whose counts are already known, such as rows saved by a sink."""
    return spark.createDataFrame([tuple(r) for r in rows], AUDIT_SCHEMA)


def audit_log(parts: Sequence[DataFrame]) -> DataFrame:
    """Union of log parts (``UNION ALL``), in the four audit columns."""
    cols = [f.name for f in AUDIT_SCHEMA.fields]
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out
