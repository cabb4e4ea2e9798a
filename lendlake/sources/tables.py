"""Catalog tables, Parquet exports and the shared working folder.

Every save of a table goes to a folder of its own under the table's location in
the warehouse, and the catalog name is then pointed at it.  Nothing that is
being read is overwritten, and a table outlives a session whose catalog does
not.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.cleaning import as_text
from lendlake.sources import files

SAVE_MODES = {
    "replace": "overwrite",
    "overwrite": "overwrite",
    "append": "append",
    "fail": "errorifexists",
    "errorifexists": "errorifexists",
    "error": "errorifexists",
}


def export_path(data_dir: str, name: str) -> str:
    """Location of the Parquet export ``name`` inside ``data_dir``."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet export as stored, with its own column types."""
    return spark.read.parquet(export_path(data_dir, name))


def read_text_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet export with every column as text, as a CSV export would be read."""
    return as_text(read_export(spark, data_dir, name))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir`` of the session.

    Stream checkpoints and intermediate folders live here, so they survive
    the loss of an executor or the driver.  When the setting is absent, a
    folder inside the warehouse (also shared by the cluster) is used.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = posixpath.dirname(current.rstrip("/"))
    if not base:
        base = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_lendlake_work")
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A new output folder for one run of ``job`` over the inputs in ``data_dir``, under the work folder.

    No two runs share one, so none overwrites what another still reads.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return posixpath.join(work_dir(spark), job, tag, uuid.uuid4().hex)


def table_location(spark: SparkSession, name: str) -> str:
    """Folder that holds the data of table ``name``.

    ``<warehouse>/<table>`` for the default database and
    ``<warehouse>/<database>.db/<table>`` for ``database.table``, the layout
    Spark uses for managed tables.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    parts = [p.strip("`") for p in name.split(".")]
    if len(parts) == 2 and parts[0] != "default":
        return posixpath.join(warehouse, f"{parts[0]}.db", parts[1])
    return posixpath.join(warehouse, parts[-1])


@dataclass(frozen=True)
class SavedTable:
    """What a save wrote: the number of rows, and a frame that reads the table as it was saved.

    The frame reads the saved files themselves, so it stays valid when another
    job replaces the table.
    """

    rows: int
    frame: DataFrame


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


# Folders that this run has written, and may therefore clear away again.
_written: set[str] = set()


def versions(spark: SparkSession, name: str) -> list[str]:
    """Folders of all complete saves of table ``name``, oldest first."""
    return files.versions(spark, table_location(spark, name))


def clear_old_versions(spark: SparkSession, name: str, keep: int = 1) -> int:
    """Removes what earlier saves of table ``name`` left on disk, and returns the number of versions removed.

    The newest ``keep`` versions stay, at least one.  Only versions that this
    run has written itself are removed, never those of other runs or anything
    else in the table's folder.  Frames that still read a removed version fail.
    """
    old = versions(spark, name)[: -max(1, keep)]
    mine = [folder for folder in _written if folder in old]
    for folder in mine:
        files.remove(spark, folder)
        _written.discard(folder)
    return len(mine)


def _point_name_at(spark: SparkSession, name: str, saved: DataFrame, folder: str, partitioned: bool) -> None:
    """Makes the catalog name stand for the files in ``folder``.

    A table with the same columns only changes its location, so its readers
    never find it missing.  Jobs that do this at the same time all succeed; the
    last one wins.
    """
    for _ in range(20):
        try:
            if spark.catalog.tableExists(name):
                if not partitioned and _columns(spark.table(name)) == _columns(saved):
                    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
                    return
                spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.catalog.createTable(name, path=folder, source="parquet", schema=None if partitioned else saved.schema)
            if partitioned:
                spark.catalog.recoverPartitions(name)
            return
        except AnalysisException as e:
            if e.getCondition() not in ("TABLE_OR_VIEW_ALREADY_EXISTS", "TABLE_OR_VIEW_NOT_FOUND"):
                raise
    raise RuntimeError(f"table {name} is being replaced by too many other jobs")


def save_table(df: DataFrame, name: str, mode: str = "replace", partition_by: list[str] | None = None) -> SavedTable:
    """Save ``df`` as the catalog table ``name``.

    ``mode`` is ``replace`` (default), ``append`` or ``fail``; ``fail`` raises
    ``FileExistsError`` if the table exists, leaving it untouched.  Every
    replacing save writes a folder of its own below the table's location and
    then points the name at it, so frames and jobs that still read the version
    before it go on undisturbed.  Old versions stay; ``versions`` lists them.
    A managed table, whose files Spark would delete with it, was made by
    something else and is not replaced: ``FileExistsError`` is raised.
    ``append`` also finds a table that an earlier session saved and this one
    does not know yet.  The row count is observed during the write, so it
    costs no second pass.  ``partition_by`` lays the table out in folders by
    those columns, so later reads that filter on them skip the other folders.
    """
    spark = df.sparkSession
    write_mode = SAVE_MODES[mode]
    known = spark.catalog.tableExists(name)
    stored = [] if known or write_mode == "overwrite" else versions(spark, name)
    if write_mode == "errorifexists" and (known or stored):
        raise FileExistsError(f"table {name} already exists")
    if write_mode == "overwrite" and known and spark.catalog.getTable(name).tableType == "MANAGED":
        raise FileExistsError(f"table {name} was not saved by this library; rename or drop it first")
    observed = Observation(f"save_{name}_{uuid.uuid4().hex}")
    counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    if write_mode == "append" and (known or stored):
        if stored:
            _point_name_at(spark, name, spark.read.parquet(stored[-1]), stored[-1], bool(partition_by))
        writer = counted.write.mode("append").format("parquet")
        (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(name)
        return SavedTable(int(observed.get.get("rows", 0)), spark.table(name))
    folder = files.new_version(table_location(spark, name))
    writer = counted.write.partitionBy(*partition_by) if partition_by else counted.write
    writer.parquet(folder, compression="zstd")  # old versions stay on disk, so size counts
    _written.add(folder)
    saved = spark.read.parquet(folder) if partition_by else spark.read.schema(df.schema).parquet(folder)
    _point_name_at(spark, name, saved, folder, bool(partition_by))
    return SavedTable(int(observed.get.get("rows", 0)), saved)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A full scan of the stored table ``name``."""
    return spark.table(name)


def sql_read_back(spark: SparkSession, sql: str, **saved: DataFrame) -> DataFrame:
    """Run SQL over stored tables; filters and projections reach the table scan.

    ``{name}`` in the text stands for the frame given as ``name``, for
    instance the frame of a save that other jobs may replace.
    """
    return spark.sql(sql, **saved)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A table (or a parenthesised query) of a JDBC database as a DataFrame.

    Filters and column selections on the result are pushed to the database.
    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries, so a large table is not read by one task.
    """
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=dict(properties or {}),
        )
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
