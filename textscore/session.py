"""Spark session helpers.

`get_spark` builds a session with the settings the jobs are written for
(AQE on, UTC session time zone, Arrow transfer on, no UI).  On a cluster the
session usually exists already and `getOrCreate` simply returns it.

`checkpoint_root` returns the shared folder the cluster names in
`spark.checkpoint.dir`.  Jobs that cut lineage or need scratch tables write
below it, never to a machine-local temporary folder.  Only a session with a
local master (a laptop or a test) may go without the setting: it gets a fresh
local folder.  On a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
# Of wide rows, as many as give a Python worker less to write than a socket holds (4 MB by default).
BATCH_BYTES = 1_500_000


def get_spark(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "textscore") -> SparkSession:
    """A session with the settings the jobs are written for (returns the active one if it exists)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def _is_local(master: str) -> bool:
    """Whether all tasks run in the driver's own process (`local`, `local[4]`, but not `local-cluster[...]`)."""
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a new local folder."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not _is_local(sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="textscore-ckpt-")
        try:
            spark.conf.set("spark.checkpoint.dir", configured)
        except AnalysisException:
            pass  # some sessions refuse core settings at runtime; the context setting below suffices
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def limit_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of `BATCH_BYTES`, unless the session has a limit of its own.

    By default a batch has 10,000 rows, however wide.  A worker that writes tens
    of MB at once reads nothing meanwhile; its input piles up until the connection
    stalls, and the task never ends.  The setting stays, as results are computed
    later.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at `path`, in any file system that Spark reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder its final name, which must be free."""
    Path = spark._jvm.org.apache.hadoop.fs.Path
    system = Path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    if system.exists(Path(target)) or not system.rename(Path(source), Path(target)):
        raise OSError(f"can't rename {source} to {target}")


def cut_lineage(df, name: str = "lineage"):
    """Write `df` as a table in the shared checkpoint folder and continue from the written copy.

    Used where one derived table feeds several passes (it is computed once,
    in one job) and where a long lineage would make recovery after a lost
    executor costly.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
