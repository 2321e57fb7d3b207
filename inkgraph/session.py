"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package relies on. Adaptive execution re-plans
# joins from runtime sizes (broadcast only when a side is measured small),
# coalesces small partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming de-duplication keeps one key per distinct line; RocksDB keeps
    # that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "inkgraph", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting. Iterative jobs cut their lineage there,
    so an executor lost mid-loop costs one round, not the whole history.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for job output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_lineage_partitioned(df: DataFrame) -> DataFrame:
    """Like :func:`cut_lineage`, keeping the hash partitioning and sort order.

    An adaptive plan reports no partitioning until it has run, so the
    checkpoint would forget it. This one plans ``df`` statically; the
    checkpointed rows then still count as hash-partitioned on their key, and
    the next round's join on that key needs no shuffle of this side. The
    adaptive setting is switched off only while the checkpoint runs; jobs
    that share one session from several threads should each use their own
    session (``spark.newSession()``) so the switch does not reach the others.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        # A fresh projection is planned under the setting above, even if
        # ``df`` itself was already planned adaptively.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(key, before)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
