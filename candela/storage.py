"""Where jobs keep the datasets and staging tables they write.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir`` (or a folder given by the caller). Only a local session
may leave it unset, as in tests: a fresh local folder is then made and registered
as the checkpoint folder.
"""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, made locally only if unset."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if conf_dir:
        return conf_dir
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="candela-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


#: Folders that :func:`run_folder` has named in this process, oldest first.
RUN_FOLDERS: list[str] = []


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    RUN_FOLDERS.append(os.path.join(shared_root(spark), "candela", f"{job}-{uuid.uuid4().hex[:12]}"))
    return RUN_FOLDERS[-1]


def stage(spark: SparkSession, df, folder: str):
    """Write ``df`` as Parquet to ``folder`` and read it back.

    Cuts the lineage at a shared-storage table, so later steps reuse the rows
    instead of recomputing them, and a lost executor costs a re-read rather
    than a recomputation.
    """
    df.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).select(*df.columns)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there (any Hadoop file system)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this run created itself (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(path, True)


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for ``job`` over the tables in ``data_dir``.

    Running the job again on the same input replaces what the previous run
    wrote there (and resumable jobs resume from it).
    """
    import hashlib

    # Only a plain path depends on the working directory; a storage URL is taken as given.
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return os.path.join(shared_root(spark), "candela", job, tag)
