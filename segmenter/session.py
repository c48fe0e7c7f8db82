"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for job state: the session's checkpoint dir.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint dir). Only a local-mode session without one gets a fresh
    private folder; on a cluster a missing setting is an error, since a
    machine-local folder would not survive a lost executor."""
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return scratch_dir(spark)
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="segmenter-"))
        return scratch_dir(spark)
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for training state")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new table below :func:`scratch_dir`, read back. Cuts the
    lineage: later steps read files, which outlive the executors that made them."""
    spark = df.sparkSession
    path = f"{scratch_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system Spark knows."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def numbered_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers ``n`` of the folders ``name=n`` below ``path``, ascending.
    They are written one after the other, so only the last may be unfinished;
    it is then left out."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(place)] if files.exists(place) else []
    numbers = sorted(int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}="))
    if numbers and not path_exists(spark, f"{path}/{name}={numbers[-1]}/_SUCCESS"):
        numbers.pop()
    return numbers


#: Setting that bounds what the JVM hands to a Python worker at once, and the
#: bytes that it gets unless the session has a value of its own. The number of
#: rows alone does not bound a batch of long texts.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable on executors' Python workers by adding
    a zip of it to the session (once per session), as ``--py-files`` would,
    and bounds the batches that they get."""
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_segmenter_shipped", False):
        return
    if sc.getConf().get(BATCH_SETTING) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="segmenter-pkg-")
    archive = os.path.join(folder, "segmenter.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    sc._segmenter_shipped = True
