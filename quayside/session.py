"""Session-level helpers: shared folders and the run clock."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or need a scratch table write below this folder, which
    every executor can reach.  It is read from the session and never invented
    here: a job that needs it fails loudly when the cluster names none.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    return found.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder, unique to one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, name: str) -> str:
    """A fresh database whose tables live in a new folder under the shared
    checkpoint folder; used as the default home of a job's output tables when
    the caller names none."""
    db = f"qs_{name}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{run_folder(spark, name)}'")
    return db


def run_instant() -> _dt.datetime:
    """The load instant of a run: one value, taken once on the driver.

    Using a literal instead of ``current_timestamp()`` keeps a preview and the
    write of the same run on the same value.
    """
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
