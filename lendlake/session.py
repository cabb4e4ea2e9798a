"""Session settings the jobs are designed for.

The jobs only use built-in Spark operators, so they run on any session.  These
settings matter at scale: adaptive execution re-plans joins at run time
(broadcasting a side that turns out small, splitting skewed partitions such as
a card that holds a large share of all loans, or the loans without a card),
and ANSI mode makes bad casts fail instead of silently producing null.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lendlake", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf``; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
