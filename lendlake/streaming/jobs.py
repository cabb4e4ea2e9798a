"""Structured Streaming versions of the keyed jobs over arriving loan export files.

Sources.  Loan exports are read as a file stream with an explicit all-text
schema; new files in the folder are picked up as they land.  Row-level jobs
append to a Parquet file sink, whose commit log makes each line appear
exactly once even when a batch is retried.  Running aggregates (per-card
loan counts behind the customer summary, load counts, repeated ids) keep
their state in the checkpoint and emit the changed rows of every micro-batch
to a changelog folder, one sub-folder per batch id, in which a replayed batch
is written anew beside the first attempt; after each run the changelog is folded into a snapshot with the
latest row per key.

No watermark is set: late lines are never dropped and no state expires.
State is one row per card, per loan id or per table, held by the state
store of the session (set ``spark.sql.streaming.stateStore.providerClass``
to the RocksDB provider for large key counts).

Every job runs with ``trigger(availableNow=True)``: it processes what is
there, stops, and on the next call resumes from the checkpoint, so a stop
and restart neither repeats nor loses lines.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.operators.cleaning import any_missing, is_missing, missing_columns
from lendlake.operators.joins import frequent_values
from lendlake.plans import keyed, strict
from lendlake.plans.strict import LOAN_COLUMNS
from lendlake.sources import files
from lendlake.sources.tables import export_path, read_text_export, work_dir

LOAN_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LOAN_COLUMNS])


@dataclass(frozen=True)
class StreamSource:
    """A folder of loan export files, optionally narrowed to file names matching ``pattern``.

    ``stamp`` tells one export from another that replaced it in the same place.
    """

    folder: str
    pattern: str | None = None
    file_format: str = "parquet"
    stamp: str = ""

    @property
    def identity(self) -> str:
        text = f"{self.file_format}:{self.folder.rstrip('/')}:{self.pattern or ''}:{self.stamp}"
        return hashlib.sha1(text.encode()).hexdigest()[:16]


def export_source(spark: SparkSession, data_dir: str, name: str = keyed.LOANS) -> StreamSource:
    """The stream source of export ``name`` in ``data_dir``: its folder, or its single file.

    An export that replaced another counts as a new source, so its stream
    starts afresh: a file is known by its size and time of change, a folder by
    those of its oldest file, which stays when further files arrive.  Raises
    ``FileNotFoundError`` if there is no such export.
    """
    path = export_path(data_dir, name)
    if files.is_folder(spark, path):
        parts = [(changed, part, size) for part, size, changed in files.listing(spark, path) if part[0] not in "._"]
        return StreamSource(path, stamp=str(min(parts, default="")))
    return StreamSource(data_dir.rstrip("/"), f"{name}.parquet", stamp=str(files.status(spark, path)))


def read_loan_stream(
    spark: SparkSession, source: StreamSource, max_files_per_trigger: int | None = None, schema: T.StructType = LOAN_TEXT_SCHEMA
) -> DataFrame:
    """Loan export lines as a stream, by default with every column as text."""
    reader = spark.readStream.schema(schema).format(source.file_format)
    if source.file_format == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if source.pattern:
        reader = reader.option("pathGlobFilter", source.pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source.folder)


def arrived_loans(spark: SparkSession, source: StreamSource) -> DataFrame:
    """The loan export lines that are in the stream's folder now, as a table."""
    reader = spark.read.schema(LOAN_TEXT_SCHEMA).format(source.file_format)
    if source.file_format == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if source.pattern:
        reader = reader.option("pathGlobFilter", source.pattern)
    return reader.load(source.folder)


def stream_dir(
    spark: SparkSession, job: str, source: StreamSource, base: str | None = None, schema: T.StructType | None = None
) -> str:
    """Stable folder of one job over one source: ``checkpoint/`` and ``output/`` live there.

    The folder is named after the source and, when given, the schema of the
    rows the stream writes, so a changed job starts a fresh checkpoint instead
    of resuming state it cannot read.
    """
    identity = source.identity
    if schema is not None:
        identity += "-" + hashlib.sha1(schema.json().encode()).hexdigest()[:8]
    return posixpath.join(base or posixpath.join(work_dir(spark), "streams"), job, identity)


def stream_table(job: str, folder: str) -> str:
    """Name of the table over the output of ``job`` in ``folder``; no batch job saves under it."""
    return f"{job}_stream_{hashlib.sha1(folder.encode()).hexdigest()[:12]}"


def append_to_folder(df: DataFrame, folder: str, table: str | None = None) -> DataFrame:
    """Run a row-level stream into a Parquet file sink and return the sink's rows.

    With ``table`` the sink is also the catalog table of that name.
    """
    output = posixpath.join(folder, "output")
    writer = df.writeStream.format("parquet").option("path", output).outputMode("append")
    writer = writer.option("checkpointLocation", posixpath.join(folder, "checkpoint")).trigger(availableNow=True)
    (writer.toTable(table) if table else writer.start()).awaitTermination()
    return df.sparkSession.read.schema(df.schema).parquet(output)


def update_changelog(
    df: DataFrame,
    folder: str,
    keys: Sequence[str],
    emit: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    start: DataFrame | None = None,
) -> DataFrame:
    """Run an aggregating stream in update mode; return the latest row per key.

    Each micro-batch writes ``emit`` of its changed rows to a changelog.  After
    the run, finished batches are folded into a snapshot, so the next run
    reads that and the batches after it, never the whole history.  ``start``
    gives rows that hold before any data arrives.
    """
    spark = df.sparkSession
    changelog, snapshots = posixpath.join(folder, "changelog"), posixpath.join(folder, "snapshots")
    shape = emit(spark.createDataFrame([], df.schema)).schema
    seed = start if start is not None else spark.createDataFrame([], shape)
    if next(_finished(spark, snapshots), None) is None:
        seed.write.parquet(_attempt(snapshots, -1))

    def write(batch: DataFrame, batch_id: int) -> None:
        emit(batch).write.parquet(_attempt(changelog, batch_id))

    query = df.writeStream.outputMode("update").foreachBatch(write)
    query = query.option("checkpointLocation", posixpath.join(folder, "checkpoint")).trigger(availableNow=True)
    query.start().awaitTermination()
    return _folded(spark, changelog, snapshots, shape, keys)


def _attempt(folder: str, batch_id: int) -> str:
    """A new folder for one attempt at writing a batch, so what a stopped run left behind is never in the way."""
    return posixpath.join(folder, f"batch_id={batch_id}", f"attempt-{uuid.uuid4().hex}")


def _finished(spark: SparkSession, folder: str, after: int = -2) -> Iterator[tuple[int, str]]:
    """Number and folder of every completely written batch with a number above ``after``, newest first."""
    names = [name for name, _, _ in files.listing(spark, folder) if name.startswith("batch_id=")]
    for batch_id in sorted((int(n.split("=")[1]) for n in names), reverse=True):
        if batch_id <= after:
            return
        home = posixpath.join(folder, f"batch_id={batch_id}")
        attempts = [posixpath.join(home, name) for name, _, _ in files.listing(spark, home)]
        whole = next((a for a in attempts if files.exists(spark, posixpath.join(a, "_SUCCESS"))), None)
        if whole:
            yield batch_id, whole


def _folded(spark: SparkSession, changelog: str, snapshots: str, shape: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The latest row per key as a snapshot that includes every finished batch; written if there are newer ones."""
    done, snapshot = next(_finished(spark, snapshots))
    newer = dict(_finished(spark, changelog, after=done))
    reader = spark.read.schema(shape)
    state = reader.parquet(snapshot)
    if not newer:
        return state
    rows = state.withColumn("batch_id", F.lit(done).cast("long"))
    numbered = T.StructType([*shape.fields, T.StructField("batch_id", T.LongType())])
    rows = rows.unionByName(spark.read.schema(numbered).option("basePath", changelog).parquet(*newer.values()))
    values = [c for c in shape.names if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    folded = _attempt(snapshots, max(newer))
    latest.select(*[F.col(c) if c in keys else F.col(f"latest.{c}").alias(c) for c in shape.names]).write.parquet(folded)
    return reader.parquet(folded)


def _typed_stream(lines: DataFrame) -> DataFrame:
    return keyed.type_loans(keyed.load_clean_loans(lines).table)


# ---------------------------------------------------------------- jobs over a folder of exports


def loans_enriched_stream(
    spark: SparkSession, source: StreamSource, base: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Typed, enriched loans appended as lines arrive; returns the output.

    The output is also a catalog table, named by ``stream_table``.
    """
    lines = read_loan_stream(spark, source, max_files_per_trigger)
    enriched = keyed.enrich_loans(_typed_stream(lines))
    folder = stream_dir(spark, "loans_enriched", source, base, enriched.schema)
    return append_to_folder(enriched, folder, stream_table("loans_enriched", folder))


def books_with_customers_stream(
    spark: SparkSession,
    source: StreamSource,
    customers: DataFrame,
    base: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Arriving loans enriched and left-joined to the fixed customer table ``customers``.

    The output is also a catalog table, named by ``stream_table``.
    """
    lines = read_loan_stream(spark, source, max_files_per_trigger)
    frequent = frequent_values(_typed_stream(arrived_loans(spark, source)), "book_customer_fk")
    detail = keyed.enriched_detail(_typed_stream(lines), customers, frequent=frequent)
    folder = stream_dir(spark, "books_with_customers", source, base, detail.schema)
    return append_to_folder(detail, folder, stream_table("books_with_customers", folder))


def books_per_customer_stream(
    spark: SparkSession,
    source: StreamSource,
    customers: DataFrame,
    base: str | None = None,
    max_files_per_trigger: int | None = None,
    job: str = "books_per_customer",
) -> DataFrame:
    """Running per-customer summary: the latest state, one row per (customer_pk, customer_name).

    The stream keeps one state row per card number (loans, first checkout,
    last return).  After each micro-batch the customers of the cards in it are
    emitted with their new totals.  ``job`` names the stream's own folder.
    """
    lines = read_loan_stream(spark, source, max_files_per_trigger)
    loans = _typed_stream(lines).where(F.col("book_customer_fk").isNotNull())
    per_card = keyed.loans_per_card(loans)
    folder = stream_dir(spark, job, source, base, per_card.schema)
    return update_changelog(
        per_card, folder, ["customer_pk", "customer_name"], emit=lambda cards: keyed.summarise_cards(cards, customers)
    )


def frequent_borrowers_stream(
    spark: SparkSession,
    source: StreamSource,
    customers: DataFrame,
    n: int = keyed.FREQUENT_THRESHOLD,
    base: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Customers whose running loan count is above ``n``, from the running summary's state."""
    summary = books_per_customer_stream(spark, source, customers, base, max_files_per_trigger, job="frequent_borrowers")
    return summary.where(F.col("total_books_borrowed") > n)


def incomplete_loan_rows_stream(
    spark: SparkSession, source: StreamSource, base: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arriving lines with a missing field, appended to a quarantine folder with the missing columns."""
    lines = read_loan_stream(spark, source, max_files_per_trigger)
    cols = list(LOAN_COLUMNS)
    quarantined = lines.where(any_missing(lines, cols)).withColumn("missing_columns", missing_columns(lines, cols))
    return append_to_folder(quarantined, stream_dir(spark, "incomplete_loan_rows", source, base, quarantined.schema))


def library_records_stream(
    spark: SparkSession,
    source: StreamSource,
    customers_raw: DataFrame,
    base: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The strict job over arriving lines: complete lines typed and joined to the strict customers.

    Incomplete lines are left to ``incomplete_loan_rows_stream``; between them
    the two outputs account for every line.
    """
    lines = read_loan_stream(spark, source, max_files_per_trigger)
    frequent = frequent_values(strict.strict_loans(arrived_loans(spark, source)), "customer_id")
    records = strict.library_records(strict.strict_loans(lines), strict.strict_customers(customers_raw), frequent)
    return append_to_folder(records, stream_dir(spark, "library_records", source, base, records.schema))


def load_metrics_stream(
    spark: SparkSession, source: StreamSource, base: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running load counts of the loan stream: lines loaded, removed for a missing id, kept."""
    lines = read_loan_stream(spark, source, max_files_per_trigger)
    counts = lines.groupBy(F.lit(keyed.LOANS).alias("table_name")).agg(
        F.count(F.lit(1)).cast("long").alias("rows_loaded"),
        F.count_if(is_missing(lines, "id")).cast("long").alias("rows_removed"),
    )
    folder = stream_dir(spark, "load_metrics", source, base, counts.schema)
    latest = update_changelog(counts, folder, ["table_name"], start=spark.createDataFrame([(keyed.LOANS, 0, 0)], counts.schema))
    return latest.select(
        "table_name",
        "rows_loaded",
        F.lit(len(LOAN_COLUMNS)).cast("long").alias("columns_renamed"),
        "rows_removed",
        (F.col("rows_loaded") - F.col("rows_removed")).alias("rows_kept"),
    )


def duplicate_loan_ids_stream(
    spark: SparkSession, source: StreamSource, base: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Loan ids seen on two or more lines so far, with their number of lines."""
    lines = read_loan_stream(spark, source, max_files_per_trigger)
    clean = keyed.load_clean_loans(lines).table
    counts = clean.groupBy(keyed.integer_key("id").alias("loan_id")).agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
    folder = stream_dir(spark, "duplicate_loan_ids", source, base, counts.schema)
    latest = update_changelog(counts, folder, ["loan_id"])
    return latest.where(F.col("occurrences") >= 2)


# ---------------------------------------------------------------- the same over an export folder


def loans_enriched_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``loans_enriched_stream`` over the loans export of ``data_dir``."""
    return loans_enriched_stream(spark, export_source(spark, data_dir))


def books_with_customers_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``books_with_customers_stream`` with the typed customers of ``data_dir``."""
    return books_with_customers_stream(spark, export_source(spark, data_dir), keyed.typed_customers(spark, data_dir))


def books_per_customer_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``books_per_customer_stream`` with the typed customers of ``data_dir``."""
    return books_per_customer_stream(spark, export_source(spark, data_dir), keyed.typed_customers(spark, data_dir))


def frequent_borrowers_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``frequent_borrowers_stream`` (more than two loans) over ``data_dir``."""
    return frequent_borrowers_stream(spark, export_source(spark, data_dir), keyed.typed_customers(spark, data_dir))


def incomplete_loan_rows_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``incomplete_loan_rows_stream`` over the loans export of ``data_dir``."""
    return incomplete_loan_rows_stream(spark, export_source(spark, data_dir))


def library_records_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``library_records_stream`` with the customer export of ``data_dir``."""
    return library_records_stream(spark, export_source(spark, data_dir), read_text_export(spark, data_dir, keyed.CUSTOMERS))


def load_metrics_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``load_metrics_stream`` over the loans export of ``data_dir``."""
    return load_metrics_stream(spark, export_source(spark, data_dir))


def duplicate_loan_ids_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``duplicate_loan_ids_stream`` over the loans export of ``data_dir``."""
    return duplicate_loan_ids_stream(spark, export_source(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements of the same rules

LOAD_METRICS_STREAM_SQL = (
    "SELECT 'loan_export' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(6 AS BIGINT) AS columns_renamed, "
    f"CAST(count(*) FILTER (WHERE {keyed.q.missing('id')}) AS BIGINT) AS rows_removed, "
    f"CAST(count(*) FILTER (WHERE NOT {keyed.q.missing('id')}) AS BIGINT) AS rows_kept FROM loan_export"
)
DUPLICATE_LOAN_IDS_STREAM_SQL = (
    "WITH "
    + keyed.q.keyed_ctes()
    + "SELECT book_pk AS loan_id, CAST(count(*) AS BIGINT) AS occurrences FROM loans_typed GROUP BY 1 HAVING count(*) >= 2"
)
