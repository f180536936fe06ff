"""Where jobs put their outputs, stores and streaming checkpoints.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session), so that every executor
and a restarted driver see the same files. Each run takes a fresh,
uniquely named subfolder and never deletes anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor shares")
    return root.rstrip("/")


def new_job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint
    folder, so that later steps neither repeat it nor depend on executors."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` of a folder of Parquet tables (only ``columns``
    if given)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
