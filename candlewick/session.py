"""Session settings, table access and the shared work folder.

Queries set the session time zone to UTC because every date and hour in this library
is a UTC date or hour. Intermediate tables, snapshots and checkpoints go under the
folder named by ``spark.checkpoint.dir``, which a cluster points at shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "candle_snapshots",
    "price_responses",
    "index_responses",
    "coin_responses",
    "feature_rows",
    "prediction_log",
    "training_runs",
    "metric_points",
    "model_files",
)


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; dates, hours and weekdays are all UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, stored as ``<data_dir>/<name>.parquet``, under its declared schema.

    Text bodies stay text and every column has the type the operators expect, whatever
    the writer inferred; tables without a declared schema are read as stored.
    """
    from candlewick.schema import TABLE_SCHEMAS

    use_utc(spark)
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(os.path.join(data_dir, f"{name}.parquet"))


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session with no setting gets a
    fresh folder of its own, because there the machine's disk is the whole cluster.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
            )
        root = tempfile.mkdtemp(prefix="candlewick-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the work root that no earlier run has used."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, cutting lineage.

    Used where one intermediate feeds several branches of a plan (numbering passes,
    joins back, forward windows), so it is computed once and survives executor loss.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
