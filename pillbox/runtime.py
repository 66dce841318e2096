"""Where jobs put what they write: snapshots, exports, rejects and stream state.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the one set on the SparkContext), never under a
machine-local temporary folder, so a lost executor or a restarted driver
finds it again. Only a local-mode session without such a folder (a test or a
laptop run) gets a fresh temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs if absent."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs write snapshots and stream state "
            "to that shared folder, so the cluster must name one"
        )
    root = tempfile.mkdtemp(prefix="pillbox-")
    sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` (never reused, never cleared)."""
    return f"{shared_root(spark)}/pillbox-runs/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(spark: SparkSession, df):
    """``df`` computed once and written to the shared checkpoint folder, its
    lineage cut there: later stages (and retries after a lost executor) read
    the files instead of recomputing the input."""
    shared_root(spark)
    return df.checkpoint(eager=True)


def stored(spark: SparkSession, df, name: str):
    """``df`` computed once and written to the shared folder as a table. Unlike ``checkpointed`` rows, later steps read
    only the columns they use."""
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def input_bytes(spark: SparkSession, files: list[str], looked_up: int = 1000) -> int:
    """Total size of ``files``. Of very many only the first are looked up one by one; the rest count as alike."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(f) for f in files[:looked_up]]
    total = sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)
    return total * len(files) // max(len(paths), 1)


# Bytes of input files per task of a CPU-heavy pass. Markup is stored at a tenth of its size or less, and a
# scan's own splits go by the stored size and by row groups, so one of them can hold hours of parsing.
TASK_BYTES = 2 << 20


def dealt_by(spark: SparkSession, df, key: str):
    """``df`` dealt by ``key`` over tasks of equal work: their number follows the size of the files behind it,
    and is at least two per core."""
    tasks = -(-input_bytes(spark, df.inputFiles()) // TASK_BYTES)
    return df.repartition(max(2 * spark.sparkContext.defaultParallelism, tasks), key)
