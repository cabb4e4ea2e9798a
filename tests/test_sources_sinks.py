"""CSV dialect, CSV round trips, table save modes and multi-target saves."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.sources import csv as csvio
from lendlake.sources import sinks, tables

from frame_checks import plan_text

# Names, titles, card numbers and dates in these tests are made up for the tests.


def fresh_dir(scratch: str) -> str:
    return tempfile.mkdtemp(dir=scratch)


def write_text(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_scan_doubled_quotes_blank_lines_and_tokens(spark, scratch):
    folder = fresh_dir(scratch)
    write_text(
        os.path.join(folder, "loans.csv"),
        'Id,Books,Book checkout\n'
        '1,"Tale, Two ","""01/02/2020"""\n'
        ",,\n"
        "\n"
        "2,NaN,03/04/2021\n"
        '3,"\tTab title", "05/06/2022"\n',
    )
    df = csvio.csv_scan(spark, folder)
    assert df.columns == ["Id", "Books", "Book checkout"]
    assert [f.dataType for f in df.schema.fields] == [T.StringType()] * 3
    rows = sorted(df.collect(), key=lambda r: r.Id or "")
    assert len(rows) == 4
    assert tuple(rows[0]) == (None, None, None)
    assert tuple(rows[1]) == ("1", "Tale, Two ", '"01/02/2020"')
    assert tuple(rows[2]) == ("2", None, "03/04/2021")
    assert rows[3].Books == "\tTab title"


def test_csv_scan_keeps_tokens_when_asked(spark, scratch):
    folder = fresh_dir(scratch)
    write_text(os.path.join(folder, "c.csv"), "customer_id,customer_name\nNaN,NaN\n")
    assert tuple(csvio.csv_scan(spark, folder, null_tokens=False).collect()[0]) == ("NaN", "NaN")


def test_csv_round_trip_keeps_spaces_commas_quotes_and_unicode(spark, scratch):
    path = os.path.join(fresh_dir(scratch), "out")
    schema = T.StructType(
        [T.StructField("k", T.LongType()), T.StructField("name", T.StringType()), T.StructField("d", T.DateType())]
    )
    # Made-up names for the test.
    rows = [(1, "Zoë Brontë ", dt.date(2021, 8, 7)), (2, 'He said "hi", twice', None), (3, None, dt.date(1500, 1, 1))]
    df = spark.createDataFrame(rows, schema)
    assert sinks.save_csv(df, path) == 3
    copy = csvio.newest_copy(spark, path)
    text = "".join(open(os.path.join(copy, f), encoding="utf-8").read() for f in os.listdir(copy) if f.endswith(".csv"))
    assert "2021-08-07" in text
    back = csvio.read_csv_copy(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_save_table_modes(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert tables.save_table(df, "modes_t").rows == 2
    assert tables.save_table(df, "modes_t", "replace").rows == 2
    assert spark.table("modes_t").count() == 2
    tables.save_table(df, "modes_t", "append")
    assert spark.table("modes_t").count() == 4
    with pytest.raises(FileExistsError):
        tables.save_table(df, "modes_t", "fail")
    assert spark.table("modes_t").count() == 4


def test_save_table_counts_an_empty_frame(spark):
    empty = spark.createDataFrame([], "k long")
    assert tables.save_table(empty, "empty_t").rows == 0
    assert spark.table("empty_t").count() == 0


def test_multi_sink_neither_means_both_and_writes_csv_from_the_table(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    path = os.path.join(fresh_dir(scratch), "both")
    result = sinks.multi_sink(df, "multi_t", path)
    assert result.written == {"sql": 1, "csv": 1}
    assert spark.table("multi_t").count() == 1


def test_multi_sink_tries_every_target_then_fails(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    blocker = os.path.join(fresh_dir(scratch), "not_a_folder")
    write_text(blocker, "a file where the CSV folder should go")
    with pytest.raises(RuntimeError, match="csv"):
        sinks.multi_sink(df, "multi_fail_t", os.path.join(blocker, "out"), to_sql=True, to_csv=True)
    assert spark.table("multi_fail_t").count() == 1


def test_work_dir_reads_the_checkpoint_setting(spark, scratch):
    assert tables.work_dir(spark) == os.path.join(scratch, "checkpoints")


def test_load_clean_csv_reads_and_keeps_repeated_keys(spark, scratch):
    from lendlake.plans import keyed

    folder = fresh_dir(scratch)
    write_text(os.path.join(folder, "c.csv"), " Customer ID ,Customer Name\n12,Ann\n12.0,Ann \nNaN,NaN\n,Bo\n13,Cy\n")
    load = keyed.load_clean_csv(spark, folder, "customer_id")
    assert load.table.columns == ["customer_id", "customer_name"]
    assert load.table.count() == 3
    assert sorted(r.customer_name for r in load.duplicates.collect()) == ["Ann", "Ann "]


def test_table_location_follows_the_warehouse_layout(spark):
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    assert tables.table_location(spark, "t") == f"{warehouse}/t"
    assert tables.table_location(spark, "default.t") == f"{warehouse}/t"
    assert tables.table_location(spark, "lib.t") == f"{warehouse}/lib.db/t"


def test_multi_sink_still_writes_csv_when_the_database_write_fails(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    path = os.path.join(fresh_dir(scratch), "csv_after_failed_jdbc")
    # A made-up URL with no driver behind it: the write fails before any connection is made.
    target = {"url": "jdbc:lendlake-none://nowhere/library", "properties": {"user": "test"}}
    result = sinks.multi_sink(df, "library_records", path, to_sql=True, to_csv=True, jdbc=target, raise_on_error=False)
    assert "sql" in result.errors and result.written == {"csv": 2}
    with pytest.raises(RuntimeError, match="sql"):
        result.raise_if_failed()


def test_csv_scan_reads_quoted_line_breaks_when_asked(spark, scratch):
    folder = fresh_dir(scratch)
    write_text(os.path.join(folder, "m.csv"), 'id,books\n1,"Two\nlines"\n2,One\n')
    rows = sorted(csvio.csv_scan(spark, folder, multi_line=True).collect())
    assert [tuple(r) for r in rows] == [("1", "Two\nlines"), ("2", "One")]


def test_jdbc_errors_propagate(spark):
    df = spark.createDataFrame([(1,)], "k long")
    # A made-up URL with no driver behind it: both calls fail before any connection is made.
    with pytest.raises(Exception):
        sinks.save_jdbc(df, "jdbc:lendlake-none://nowhere/library", "records", {"user": "test"})
    with pytest.raises(Exception):
        tables.read_jdbc(spark, "jdbc:lendlake-none://nowhere/library", "records").collect()


def test_partitioned_table_prunes_folders_on_read(spark):
    df = spark.createDataFrame([(1, "2021-01"), (2, "2021-02"), (3, "2021-02")], "k long, month string")
    assert tables.save_table(df, "partitioned_t", partition_by=["month"]).rows == 3
    back = spark.table("partitioned_t").where("month = '2021-02'")
    assert sorted(r.k for r in back.collect()) == [2, 3]
    assert "PartitionFilters: [isnotnull(month" in plan_text(back)


def test_saved_frames_outlive_a_replacement(spark):
    first = tables.save_table(spark.range(3), "replaced_t")
    tables.save_table(spark.range(5).withColumn("more", F.lit("x")), "replaced_t")
    assert (first.frame.count(), spark.table("replaced_t").count(), spark.table("replaced_t").columns) == (3, 5, ["id", "more"])
    tables.save_table(spark.range(7).withColumn("more", F.lit("x")), "replaced_t")
    assert spark.table("replaced_t").count() == 7
    assert [spark.read.parquet(v).count() for v in tables.versions(spark, "replaced_t")] == [3, 5, 7]


def test_tables_and_folders_of_others_are_never_overwritten(spark, scratch):
    spark.range(4).write.saveAsTable("managed_t")
    with pytest.raises(FileExistsError):
        tables.save_table(spark.range(1), "managed_t")
    assert spark.table("managed_t").count() == 4
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "copy")
    csvio.write_csv(spark.range(2), path)
    with pytest.raises(FileExistsError):
        sinks.save_csv(spark.range(1), path)
    assert spark.read.option("header", True).csv(path).count() == 2


def test_saving_twice_to_one_path_leaves_the_second_copy(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "copy")
    for n in (5, 3):
        assert sinks.save_csv(spark.range(n), path) == n
        os.makedirs(os.path.join(path, f"version-{10**20}-stopped"), exist_ok=True)  # a save that never ended
    assert csvio.read_csv_copy(spark, path, spark.range(1).schema).count() == 3


def test_clearing_old_versions_spares_the_newest_and_what_others_wrote(spark):
    for n in (1, 2, 3, 4):
        tables.save_table(spark.range(n), "cleared_t")
    other = os.path.join(tables.table_location(spark, "cleared_t").removeprefix("file:"), "version-0-other")
    spark.range(9).write.parquet(other)
    assert tables.clear_old_versions(spark, "cleared_t", keep=2) == 2
    assert tables.clear_old_versions(spark, "cleared_t", keep=2) == 0
    assert [spark.read.parquet(v).count() for v in tables.versions(spark, "cleared_t")] == [9, 3, 4]
    assert tables.clear_old_versions(spark, "cleared_t", keep=0) == 1 and spark.table("cleared_t").count() == 4


def test_jobs_that_save_the_same_table_at_once_all_succeed(spark):
    def save(n: int) -> int:
        return tables.save_table(spark.range(n), "contested_t").frame.count()

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(save, range(1, 13))) == list(range(1, 13))
    assert 1 <= spark.table("contested_t").count() <= 12


def test_append_finds_a_table_that_another_session_saved(spark):
    """Dropping an external table forgets it but keeps its files, as a new session with its own catalog would."""
    tables.save_table(spark.range(2), "kept_t")
    spark.sql("DROP TABLE kept_t")
    assert tables.save_table(spark.range(1), "kept_t", "append").frame.count() == 3
    assert spark.table("kept_t").count() == 3
    spark.sql("DROP TABLE kept_t")
    with pytest.raises(FileExistsError):
        tables.save_table(spark.range(1), "kept_t", "fail")
