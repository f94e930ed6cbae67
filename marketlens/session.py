"""Session helpers: the shared output folder and lineage cuts."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_fallback: Callable[[SparkSession], str] | None = None


def register_fallback(provider: Callable[[SparkSession], str] | None) -> None:
    """Let an application supply the shared folder when the session names none.

    The provider runs once per session and its folder is set as
    ``spark.checkpoint.dir``; a folder the cluster already names always wins.
    """
    global _fallback
    _fallback = provider


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables below it, so every executor can read them back.
    The setting belongs to the cluster; this library never picks a folder of
    its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and _fallback is not None:
        root = _fallback(spark)
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def output_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path below the shared folder for a job's table.

    With ``unique`` each call gets a fresh sub-folder, so a table that another
    lazily evaluated DataFrame still reads is never overwritten.
    """
    path = "/".join([shared_root(spark), "marketlens", *parts])
    if unique:
        path += "/run-" + uuid.uuid4().hex[:12]
    return path


def write_and_reload(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back (cuts lineage)."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
