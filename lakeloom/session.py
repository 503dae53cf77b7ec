"""Where jobs find their input tables and keep the output they write.

Jobs that write (datasets, managed tables, stream sinks and checkpoints) put their files under
the shared folder named by ``spark.checkpoint.dir``, so that any executor can reach them and
a lost executor's work can be redone. Only a local session without that setting gets a fresh
folder of its own, as tests do.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable job output, from ``spark.checkpoint.dir``.

    A local session with no such setting gets a new folder; a cluster session without it is
    an error, because a machine-local folder is not visible to the other executors.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="lakeloom-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    return f"{work_root(spark)}/{safe}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A catalog identifier that no earlier run has used."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label).lower()
    return f"{safe}_{uuid.uuid4().hex[:10]}"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> str:
    """Create ``database`` if missing; a new database gets its own folder under the work root,
    so files left by an earlier session are never mistaken for its tables."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
        raise ValueError(f"not a plain database name: {database!r}")
    if not spark.catalog.databaseExists(database):
        where = location or f"{work_root(spark)}/warehouse/{database}-{uuid.uuid4().hex[:12]}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{where}'")
    return database
