"""Sinks: catalog tables, JDBC databases and CSV folders, alone or together.

Every sink returns the number of rows it wrote, observed during the write.
``multi_sink`` tries every selected target and raises afterwards if any
failed, so one broken target does not stop the others.
"""

from __future__ import annotations

import uuid

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lendlake.sources import files
from lendlake.sources.csv import check_csv_target, write_csv
from lendlake.sources.tables import SAVE_MODES, save_table


def _observed_count(observed: Observation) -> int:
    return int(observed.get.get("rows", 0))


def save_csv(df: DataFrame, path: str) -> int:
    """Make ``df`` the CSV copy at ``path`` (see ``write_csv``) and return the rows written.

    Each save gets a folder of its own inside ``path``, and the newest complete
    one is the copy: ``read_csv_copy`` reads it, ``newest_copy`` names it.  So a
    rerun replaces the copy, a run that stops midway leaves the one before, and
    no file is deleted.  Raises ``FileExistsError`` if ``path`` holds something
    that was not written this way.
    """
    check_csv_target(df.sparkSession, path)
    observed = Observation(f"save_csv_{uuid.uuid4().hex}")
    write_csv(df.observe(observed, F.count(F.lit(1)).alias("rows")), files.new_version(path))
    return _observed_count(observed)


def save_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "replace",
    num_partitions: int | None = None,
    batch_size: int | None = None,
) -> int:
    """Write ``df`` to a table of a JDBC database and return the rows written.

    The caller supplies the URL and credentials (``user``, ``password``,
    ``driver`` in ``properties``).  Each partition opens its own connection,
    so ``num_partitions`` bounds the connections a large write opens, and
    ``batch_size`` sets rows per insert batch.  A replace is not atomic.
    """
    observed = Observation(f"save_jdbc_{uuid.uuid4().hex}")
    out = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    if num_partitions is not None:
        out = out.coalesce(num_partitions)
    props = dict(properties or {})
    if batch_size is not None:
        props["batchsize"] = str(batch_size)
    out.write.jdbc(url, table, mode=SAVE_MODES[mode], properties=props)
    return _observed_count(observed)


@dataclass
class SinkResult:
    """What ``multi_sink`` did: rows written and errors per target, and the saved table as a frame."""

    written: dict[str, int] = field(default_factory=dict)
    table: DataFrame | None = None
    errors: dict[str, Exception] = field(default_factory=dict)

    def raise_if_failed(self) -> None:
        if self.errors:
            detail = "; ".join(f"{k}: {v}" for k, v in self.errors.items())
            raise RuntimeError(f"{len(self.errors)} sink(s) failed: {detail}")


def multi_sink(
    df: DataFrame,
    table_name: str,
    csv_path: str | None = None,
    to_sql: bool = False,
    to_csv: bool = False,
    jdbc: Mapping[str, object] | None = None,
    raise_on_error: bool = True,
) -> SinkResult:
    """Save one frame to SQL, CSV or both, SQL first; selecting neither means both.

    The SQL target is the catalog table ``table_name``, or a JDBC table when
    ``jdbc`` gives ``url`` and ``properties``.  When both targets run and the
    SQL save succeeded, the CSV copy is written from the saved table, so the
    frame is computed once.  Every selected target is tried; with
    ``raise_on_error`` a failure of any raises after the others have run.
    """
    if not to_sql and not to_csv:
        to_sql = to_csv = True
    result = SinkResult()
    source = df
    if to_sql:
        try:
            if jdbc:
                props = dict(jdbc.get("properties") or {})
                result.written["sql"] = save_jdbc(df, str(jdbc["url"]), table_name, properties=props)
            else:
                saved = save_table(df, table_name, "replace")
                result.written["sql"] = saved.rows
                result.table = source = saved.frame
        except Exception as exc:
            result.errors["sql"] = exc
    if to_csv:
        try:
            if csv_path is None:
                raise ValueError("a CSV path is required when CSV is selected")
            result.written["csv"] = save_csv(source, csv_path)
        except Exception as exc:
            result.errors["csv"] = exc
    if raise_on_error:
        result.raise_if_failed()
    return result
