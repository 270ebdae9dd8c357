"""Where jobs keep intermediate and streaming state: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Jobs that cut lineage, keep streaming progress or stage tables write only here, so every executor
    and a restarted driver see the same files. A cluster deployment must configure it; only a
    ``local[...]`` session without one gets a fresh folder of its own.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if conf and not current:
        spark.sparkContext.setCheckpointDir(conf)
        current = spark.sparkContext.getCheckpointDir()
    folder = conf or current
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        # Local mode runs on one machine, whose disk is the shared storage; take a fresh folder.
        folder = tempfile.mkdtemp(prefix="tickframe-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared folder for one run of ``purpose``."""
    return f"{shared_dir(spark)}/tickframe/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder and return it.

    Used where one costly intermediate feeds several outputs: the outputs read the checkpoint instead
    of recomputing it, and a lost executor re-reads files rather than replaying the whole plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
