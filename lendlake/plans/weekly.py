"""The weekly run: a new loans export is merged into the saved register and the saved per-customer summary.

Only the parts of the register that hold loans of the new export are written
again, and only the customers it concerns are counted again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.plans import duckdb_sql as q
from lendlake.plans import keyed
from lendlake.plans.arrivals import _REGISTER, ARRIVALS, current_register
from lendlake.plans.strict import LOAN_COLUMNS
from lendlake.sources.buckets import BucketedTables
from lendlake.sources.tables import job_dir, read_export

REGISTER, SUMMARY = "register", "summary"
REGISTER_SCHEMA = T.StructType([T.StructField("export_batch", T.LongType()), *[T.StructField(c, T.StringType()) for c in LOAN_COLUMNS]])


def merge_export(spark: SparkSession, home: str, lines: DataFrame, customers: DataFrame, buckets: int = 64) -> BucketedTables:
    """Merge export ``lines`` into the register and summary saved in ``home``; the first merge creates them.

    ``lines`` may hold one export or several, in any order; lines of older
    exports than a loan already has replace nothing, and merging the same
    export again changes nothing.  ``customers`` are the typed customers.  A
    customer is counted again if one of their loans is in the new lines or was
    replaced by them.  Both tables change at once, when all is written.
    """
    saved = BucketedTables(spark, home, buckets)
    loan = keyed.integer_key("id")
    new = current_register(lines).select(*REGISTER_SCHEMA.names)
    loans = new.select(loan.alias("loan")).distinct()
    parts = saved.touched(loans)
    before = saved.read(REGISTER, REGISTER_SCHEMA, parts)

    card = keyed.integer_key("customer_id").alias("card")
    replaced = before.withColumn("loan", loan).join(loans, "loan", "left_semi")
    cards = replaced.select(card).union(new.select(card)).where("card IS NOT NULL").distinct()
    summary_parts = saved.touched(cards)
    counted = saved.read(SUMMARY, keyed.SUMMARY_SCHEMA, summary_parts)
    others = counted.join(cards, F.col("customer_pk") == F.col("card"), "left_anti")

    saved.replace(REGISTER, current_register(before.unionByName(new)), loan, parts)
    theirs = saved.read(REGISTER, REGISTER_SCHEMA).withColumn("card", card).join(cards, "card", "left_semi")
    summary = keyed.summarise_per_customer(keyed.type_loans(theirs), customers)
    saved.replace(SUMMARY, others.unionByName(summary), F.col("customer_pk"), summary_parts)
    saved.commit()
    return saved


def weekly_register_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save register and summary of all exports but the newest, merge that one, and return the saved summary."""
    lines, customers = read_export(spark, data_dir, ARRIVALS), keyed.typed_customers(spark, data_dir)
    newest = F.lit(lines.agg(F.max("export_batch")).first()[0])
    home = posixpath.join(job_dir(spark, "weekly", data_dir), "saved")
    merge_export(spark, home, lines.where(F.col("export_batch") < newest), customers)
    return merge_export(spark, home, lines.where(F.col("export_batch") == newest), customers).read(SUMMARY, keyed.SUMMARY_SCHEMA)


WEEKLY_REGISTER_UPDATE_SQL = "WITH " + _REGISTER + q.keyed_ctes("loan_register") + "SELECT * FROM books_per_customer"
