"""Defaults shared by the jobs, and the location of stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Inactivity gap that ends a voting session, in seconds.
DEFAULT_GAP_SECONDS = 3600
# Reference time for tenure: whole days from a user's first interaction to this instant.
DEFAULT_AS_OF = "2025-04-30 00:00:00"
# Thresholds compared by the session-count report, in seconds.
DEFAULT_GAP_GRID = (600, 1800, 3600, 7200, 86400)
# Category lookups: IDs per request, attempts per batch and pause between requests.
DEFAULT_BATCH_SIZE = 500
DEFAULT_MAX_TRIES = 10
DEFAULT_DELAY_SECONDS = 0.5

# Width of the time buckets that split one user's votes across tasks while sessionizing.
SESSION_BUCKET_SECONDS = 3600
# Undated votes all share one instant; they are split into chunks of this many sequence numbers.
UNDATED_CHUNK_ROWS = 1 << 20

# Largest table that may be broadcast to every executor, in rows.
BROADCAST_ROW_LIMIT = 100_000


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for stored tables and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``. A local session without that setting
    (tests, a laptop) gets a fresh temporary folder, which is then registered as the
    checkpoint directory so later calls agree. On a cluster the setting is required,
    because a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="paperfeed-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/paperfeed/{job}/{uuid.uuid4().hex}"
