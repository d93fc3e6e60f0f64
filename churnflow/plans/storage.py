"""Where jobs keep intermediate and output data, and how they cut lineage.

Everything goes under the session's checkpoint directory, which on a cluster
is shared storage every executor can reach. Jobs never fall back to a
machine-local folder.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory (``spark.checkpoint.dir`` or ``setCheckpointDir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/churnflow/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage", codec: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint directory and continue from the written copy.

    Used before steps that read the same input several times (model fitting,
    metrics, exact quantiles), so an upstream scan and shuffle run once, a
    lost executor does not force them to run again, and later passes read a
    compact columnar copy. One job computes and writes the data. For large
    texts the codec ``zstd`` saves disk.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path, compression=codec)
    return df.sparkSession.read.parquet(path)


@contextlib.contextmanager
def staged(df: DataFrame, name: str = "stage") -> Iterator[DataFrame]:
    """``materialize`` for a step whose results are computed before it ends.

    Yields the written copy and removes the folder this call wrote once the
    block exits, so repeated runs do not pile up scratch data.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    try:
        yield df.sparkSession.read.parquet(path)
    finally:
        _remove_own_folder(df.sparkSession, path)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
