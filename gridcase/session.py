"""Session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20  # Arrow data that a task hands to Python at once in small batches

# Settings that suit every job in the package.  AQE re-plans joins and
# shuffle partition counts from real sizes, so a dimension that is small at
# run time is broadcast and a skewed join partition is split.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "gridcase",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def small_batches(spark: SparkSession):
    """Jobs run inside hand rows to Python in batches of some ``BATCH_BYTES``.

    Spark's own limits allow 10,000 rows or 64 MB, of which every step of every task holds several
    copies, so long texts take gigabytes.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming progress write below this folder.
    On a cluster it must be set to shared storage, and this raises when it is
    missing.  Only a local-mode session, where every task runs on this
    machine, gets a fresh temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        import tempfile
        value = tempfile.mkdtemp(prefix="gridcase-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint folder for one run of a job."""
    import uuid
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
