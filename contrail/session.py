"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import logging
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Lookups at or below this many rows are shipped whole to every task.  The
# flight lookups are fixed-size tables of a few hundred rows; anything larger
# than this falls back to a shuffled join.
BROADCAST_ROW_LIMIT = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local session has none (a laptop or a test), a private folder is
    created and registered so that later calls agree on it.  On a cluster
    that folder would lie on one machine only, so the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
        root = tempfile.mkdtemp(prefix="contrail-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    path = f"{checkpoint_root(spark)}/contrail/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast join for ``df`` only when it has at most ``limit`` rows.

    The count runs on the lookup, never on the fact table, so it is cheap; it
    is made anew each time, because lookups may grow during a session.  A
    lookup that outgrows the limit keeps a shuffled join instead.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    log.warning("lookup has more than %d rows; not broadcasting it", limit)
    return df


@contextmanager
def shuffles_of_at_most(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Streams started inside shuffle to this many partitions at most; the session gets its own number back.

    A stream keeps the number it started with, and each batch opens and saves the state of every
    partition, so many of them cost far more than the work on a small state.
    """
    own = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(own), partitions)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", own)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    Iterative jobs (model fits make many passes) then scan columnar files
    instead of recomputing the lineage, and a lost executor costs a re-read,
    not a rerun of the whole plan.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/table"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
