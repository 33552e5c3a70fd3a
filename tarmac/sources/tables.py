"""Input tables, shared working folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Most rows a side may have to be broadcast to every task. Dimension tables here are the airport
# master list (hundreds of lines) and zone polygon edges; anything larger is joined by shuffle.
BROADCAST_ROW_LIMIT = 2_000_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder``, stored as ``{name}.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def flight_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_lines")


def airport_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airport_lines")


def zone_polygons(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "zone_polygons")


def store_objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_objects")


def ingest_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingest_requests")


def broadcast_if_small(df: DataFrame, bound: DataFrame | None = None,
                       limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it is proven small, else ``df`` unchanged so that the
    join shuffles. ``bound`` is a cheap table whose row count bounds ``df`` (for example the
    raw lines a dimension is built from); counting it is a metadata read for Parquet."""
    n = (bound if bound is not None else df).count()
    return F.broadcast(df) if n <= limit else df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder: ``spark.checkpoint.dir`` from the session, or the
    SparkContext's checkpoint folder. Only a local-mode session without one gets a fresh
    temporary folder, which is then registered as its checkpoint folder."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tarmac-")
    sc.setCheckpointDir(folder)
    return str(sc._jsc.sc().getCheckpointDir().get()).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared working folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """A filesystem path for a ``file:`` URI or plain path (for local-mode tests)."""
    return path[len("file:"):] if path.startswith("file:") else path


def _located(spark: SparkSession, path: str):
    """A path and its file system, through the Hadoop configuration the cluster uses."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists."""
    p, fs = _located(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if it does not exist."""
    p, fs = _located(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move a file to a new name in one step. False, and no change, if the name is taken."""
    p, fs = _located(spark, target)
    fs.mkdirs(p.getParent())
    return not fs.exists(p) and bool(fs.rename(_located(spark, source)[0], p))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a working file or folder that the same run made by ``scratch_path``."""
    p, fs = _located(spark, path)
    fs.delete(p, True)


def durable(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut. The plan is
    computed once: it is cached while the checkpoint is written (a reliable checkpoint otherwise
    computes it twice) and released afterwards."""
    spark = df.sparkSession
    shared_dir(spark)
    df.persist()
    try:
        return df.checkpoint()
    finally:
        df.unpersist()
