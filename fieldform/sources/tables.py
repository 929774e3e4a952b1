"""Table access and output locations.

Jobs read named Parquet tables from a folder given by the caller, and write their outputs under
an output root: the ``fieldform.output.dir`` setting of the session when set, otherwise a folder
inside the cluster's shared checkpoint folder. Each run writes into its own run-stamped folder,
so reruns never overwrite or delete earlier output.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from fieldform.session import checkpoint_dir

OUTPUT_SETTING = "fieldform.output.dir"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named Parquet table of ``tables_dir``; filters and column choices reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/fieldform-output"


def run_stamp(now: _dt.datetime | None = None) -> str:
    """``YYYYMMDD_HHMMSS`` of the run (UTC)."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%d_%H%M%S")


def unique_stamp(stamp: str | None = None) -> str:
    """The run stamp plus a short random suffix, so two runs in the same second stay apart."""
    return f"{stamp or run_stamp()}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, job: str, stamp: str | None = None) -> str:
    """A fresh folder for one run of a job: ``<root>/<job>/run_ts=<stamp>-<unique>``."""
    return f"{output_root(spark)}/{job}/run_ts={unique_stamp(stamp)}"


def save_shared(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet into a fresh folder of the shared checkpoint folder, read back.

    Cuts the lineage like ``checkpoint()``, but keeps column pruning, compression and known sizes:
    a join against the saved table can broadcast it or split a skewed key at run time, and a lost
    executor costs a re-read instead of a recomputation.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
