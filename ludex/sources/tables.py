"""Table locations, reads and whole-table replacement.

Layers are stored as unpartitioned Parquet directories under a root folder,
one directory per table. A job's output replaces the table whole. Tables that
must survive a failed run have two versions in their folder: a new one is
written over the older, and readers take the one that was completed last.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    """Location of a named table under a root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a named Parquet table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staging files.

    The cluster names it in ``spark.checkpoint.dir``; that setting is read from
    the session. Only a local-mode session without one gets a private folder,
    so that single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ludex jobs")
        current = tempfile.mkdtemp(prefix="ludex-checkpoint-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current


def work_root(spark: SparkSession) -> str:
    """Folder for job outputs when the caller names none.

    ``spark.ludex.warehouse.dir`` wins when set; otherwise a ``ludex`` folder
    beside the checkpoints.
    """
    configured = spark.conf.get("spark.ludex.warehouse.dir", None)
    if configured:
        return configured
    return f"{checkpoint_root(spark).rstrip('/')}/ludex"


# Scratch folders created by this process; only these may be removed.
_OWN_SCRATCH: set[str] = set()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, run-private folder under the checkpoint root."""
    path = f"{checkpoint_root(spark).rstrip('/')}/scratch/{purpose}-{uuid.uuid4().hex}"
    _OWN_SCRATCH.add(path)
    return path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def remove_own_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that this run created with ``new_scratch_dir``."""
    if path not in _OWN_SCRATCH:
        raise ValueError("only scratch folders made by this run may be removed")
    _OWN_SCRATCH.discard(path)
    fs, hpath = _hadoop_fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df``; each task writes its own files."""
    df.write.mode("overwrite").parquet(path)


VERSIONS = ("a", "b")


def _completed(spark: SparkSession, path: str) -> dict[str, int]:
    """When each complete version of a replaceable table was finished. Spark marks a folder as its last step."""
    times = {}
    for version in VERSIONS:
        fs, mark = _hadoop_fs(spark, f"{path}/{version}/_SUCCESS")
        if fs.exists(mark):
            times[version] = fs.getFileStatus(mark).getModificationTime()
    return times


def was_replaced(spark: SparkSession, path: str) -> bool:
    """Whether ``replace_table`` has ever completed a version of the table."""
    return bool(_completed(spark, path))


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table that ``replace_table`` writes."""
    completed = _completed(spark, path)
    if not completed:
        raise FileNotFoundError(f"no complete version of a table in {path}")
    return spark.read.parquet(f"{path}/{max(completed, key=completed.get)}")


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows.

    The rows are written once, over the version before the current one. The
    current one stays as it is, so readers keep it until the new one is
    complete, and for good if the run fails.
    """
    completed = _completed(spark, path)
    target = f"{path}/{min(VERSIONS, key=lambda version: completed.get(version, 0))}"
    write_table(df, target)
    return spark.read.parquet(target)


def replace_table_counted(spark: SparkSession, df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """``replace_table`` that also returns the number of rows written.

    The count is an ``Observation`` gathered while the rows are written, so
    the data is not scanned a second time to count it.
    """
    observed = Observation("rows_written")
    stored = replace_table(spark, df.observe(observed, F.count(F.lit(1)).alias("rows")), path)
    return stored, int(observed.get["rows"])


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return a scan of it.

    Used between stages of a job: the written table cuts the lineage, so a
    lost executor recomputes from the stored stage, not from the source.
    """
    write_table(df, path)
    return spark.read.parquet(path)
