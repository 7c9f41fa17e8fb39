"""Spark session creation, configuration and checkpointing helpers."""

import os
import uuid
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_DIR_ENV_VAR = "EMBERLOOM_LOCAL_FOLDER"
BROADCAST_THRESHOLD_KEY = "spark.emberloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up checkpoints from completed iterations.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep Arrow batches of images and cached blocks small enough for their memory to be reused.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Recording the Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    name: str = "emberloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also supports externally created sessions."""
    options = SESSION_DEFAULTS | (settings or {})
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, above which operators fall back to a shuffle."""
    return int(spark.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES)))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then takes the folder in the environment
    variable ``EMBERLOOM_LOCAL_FOLDER``, or else one inside its SQL warehouse.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if shared_dir is None:
        if not context.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        shared_dir = os.environ.get(
            LOCAL_DIR_ENV_VAR, f"{warehouse_dir}/emberloom-work"
        )
    if (
        checkpoint_dir is None
        or urlparse(shared_dir).path.strip("./") not in checkpoint_dir
    ):
        context.setCheckpointDir(shared_dir)
    return shared_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Run :func:`checkpoint` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(df.observe(observation, *metric_columns)), observation.get
