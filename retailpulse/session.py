"""Session settings and the shared work folder.

Jobs never pick a machine-local scratch folder: anything they must persist
between steps (stream checkpoints, lineage cuts, staged tables) goes under the
folder the cluster names in ``spark.checkpoint.dir``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a job session wants: adaptive execution (partition coalescing towards
# 256 MB shuffle partitions and skew-join splitting at run time), zone-less parsing
# of stored wall times, and RocksDB for streaming state (dedup ids and windowed
# counts stay off the JVM heap however many keys a day holds).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def builder(app_name: str = "retailpulse", master: str | None = None):
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Raises when the session names none; set it in the cluster configuration.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            d = jdir.get()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    return d.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize df reliably (replicated checkpoint files) and drop its lineage.

    Used by iterative jobs so a lost executor does not replay every iteration.
    """
    spark = df.sparkSession
    spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint df for broadcast only after proving it has at most max_rows rows.

    Dimension tables (symbol listing, portfolio, short interest, analyst routes)
    are small by nature, but a broadcast that grows with the data kills executors,
    so the bound is checked with a cheap capped count.  Above the bound the plain
    frame is returned and Spark plans a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin df over the cluster when it arrives in fewer partitions than cores.

    CPU-heavy per-row steps (tokenizing comments, parsing pages) would otherwise
    run in as many tasks as the input has splits: one task for a table stored as
    a single row group.  A large table read from many files already has enough
    partitions and is returned unchanged, so this costs nothing at scale.
    Round-robin repartitioning sorts locally first, so a retried task sends the
    same rows to the same partitions.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
