"""Session helpers: table paths and the shared work folder.

Jobs that must write files (sinks, saved models, lineage cuts) write below the
folder that the cluster names in ``spark.checkpoint.dir``.  That folder is
shared by all executors, so it survives the loss of any one of them.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside the folder ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When that setting is absent, the context's checkpoint directory (set with
    ``SparkContext.setCheckpointDir``) is used.  The context's directory is
    set from the setting when it has none yet, so ``DataFrame.checkpoint()``
    works as well.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        # In local mode every executor thread shares this machine's disk, so a
        # fresh local folder is a shared folder.  On a cluster there is no such
        # fallback: the setting must name a shared file system.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def work_path(spark: SparkSession, name: str, unique: bool = False) -> str:
    """A path below the shared folder for job output called ``name``.

    With ``unique`` the path gets a fresh suffix, for scratch output of one run.
    """
    base = f"{shared_root(spark)}/tessera-work/{name}"
    return f"{base}-{uuid.uuid4().hex}" if unique else base


def tables_key(tables_dir: str) -> str:
    """A short name for a tables folder, so that jobs on different folders write to different places."""
    return hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created itself in this run.

    Only for paths made with ``work_path(..., unique=True)`` by the same call;
    never for a path that came from an argument, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
