"""Session helpers: building a local session, and the shared work folder.

Jobs that cut lineage or write result tables do so under the folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only a local-mode session without it gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.driver.memory": "12g",
}


def local_session(app: str = "ledgerlens", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session with the settings the library is tuned for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(_DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster ``spark.checkpoint.dir`` must be set to a shared file system.
    A local-mode session without it gets a fresh private folder, which is then
    registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running ledgerlens jobs")
        root = tempfile.mkdtemp(prefix="ledgerlens-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint root and read it back.

    This cuts the lineage of iterative jobs: later rounds plan against a
    plain Parquet scan, nothing is computed twice, and a lost executor costs
    at most the current round.  ``release`` deletes the folder again.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    out.stored_path = path
    return out


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, to be joined by sorting and shuffling both sides, whatever its size on disk.

    Spark broadcasts a table that is small on disk, but ids compress to a
    tenth or less: unpacked in the driver and in every task it can fill their
    memory.  A sorted side spills instead.
    """
    out = df.hint("merge")
    if "stored_path" in df.__dict__:
        out.stored_path = df.stored_path
    return out


def _hadoop(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it names it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that its path names."""
    store, folder = _hadoop(spark, path)
    return store.exists(folder)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """The paths inside a folder; none if it does not exist."""
    store, folder = _hadoop(spark, path)
    return [f.getPath().toString() for f in store.listStatus(folder)] if store.exists(folder) else []


def file_states(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of change of a file, or of each file in a folder; equal as long as nothing has changed."""
    store, folder = _hadoop(spark, path)
    return tuple(sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in store.listStatus(folder)))


def release(*tables: DataFrame) -> None:
    """Delete the folders that ``materialize`` wrote for ``tables``, once nothing reads them any more."""
    for table in tables:
        path = table.__dict__.pop("stored_path", None)
        if path:
            store, folder = _hadoop(table.sparkSession, path)
            store.delete(folder, True)
