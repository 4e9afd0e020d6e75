"""Working storage that outlives any executor: the shared folder named in ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from aftercare.sources.tables import write_table


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aftercare-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that downstream consumers reuse it instead of recomputing it."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table, as an alternative to :func:`checkpoint`.

    This enables column pruning and gives the planner accurate sizes. Iterative jobs need that: a
    checkpoint keeps the size estimate of its plan, which every self-join squares.
    """
    return write_table(df, new_scratch_path(df.sparkSession, "work"))


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`materialize`, but bucketed, so that joins on ``key`` shuffle only the other side."""
    spark = df.sparkSession
    conf_keys = "spark.sql.shuffle.partitions", "spark.sql.sources.bucketing.maxBuckets"
    num_buckets = min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)
    name = f"work_{uuid.uuid4().hex}"
    df.write.bucketBy(num_buckets, key).saveAsTable(
        name, format="parquet", path=new_scratch_path(spark, "work")
    )
    bucketed_df = spark.table(name)
    # The catalog entry is only needed to open the table. Dropping an external table leaves its files in place.
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df
