"""Session helpers: building a session and locating the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "holdwise", **conf) -> SparkSession:
    """Create (or reuse) a session with the settings the operators are tuned for.

    Adaptive execution stays on so that joins against small derived tables turn into
    broadcasts at run time when their measured size allows it, and skewed shuffle
    partitions are split.  Streaming state (the request ids seen so far, which grow
    with the stream) lives in RocksDB rather than on the JVM heap, with changelog
    checkpointing so each micro-batch uploads only what changed.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, wiring the session setting into the context.

    The folder named by ``spark.checkpoint.dir`` is used when set.  Only a local
    session without that setting gets a private temporary folder; a cluster session
    without it is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdwise-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        f"set {CHECKPOINT_CONF} to a shared folder; operators that cut lineage need it"
    )
