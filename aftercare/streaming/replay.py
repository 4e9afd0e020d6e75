"""Backfill streaming jobs by replaying a stored table in arrival order."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aftercare.parallel import parallel_map
from aftercare.sources import files
from aftercare.streaming.job import StreamJob

_QUANTILE_ACCURACY = 100


def split_into_batches(
    df: DataFrame, order: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of ``order``, which must be numeric and non-null. Ties share a batch."""
    if num_batches == 1:
        return [df]
    fractions = [i / num_batches for i in range(1, num_batches)]
    quantiles = F.percentile_approx(order, fractions, _QUANTILE_ACCURACY)
    bounds, null_count = df.agg(quantiles, F.count_if(order.isNull())).first()
    if null_count:
        raise ValueError(
            f"{null_count} rows cannot be replayed, since their order is null"
        )
    batches = []
    for bound in bounds or [0] * len(fractions):
        batches.append(df.filter(order <= bound))
        df = df.filter(order > bound)
    return [*batches, df]


def read_inbox(spark: SparkSession, inbox: str, schema: StructType | str) -> DataFrame:
    """Stream the Parquet directories ``<inbox>/arrival-*``. Producers must write to a temporary path, then rename it."""
    return spark.readStream.schema(schema).parquet(f"{inbox}/arrival-*")


def replay(
    df: DataFrame,
    order: Column,
    inbox: str,
    jobs: Sequence[StreamJob],
    num_batches: int = 3,
) -> None:
    """Replay ``df`` to the jobs through the ``inbox`` directory in ``num_batches`` batches.

    After each batch lands, the jobs resume from their checkpoints, process it and stop, as they
    do in a scheduled run. Calling this function again resumes an interrupted replay.
    """
    spark = df.sparkSession
    pending_dir = f"{inbox}/waiting"
    if not (
        files.exists(spark, pending_dir) or files.exists(spark, f"{inbox}/arrival-0")
    ):
        batches = split_into_batches(df, order, num_batches)
        staging_dir = f"{inbox}/draft-{uuid.uuid4().hex}"
        parallel_map(
            spark,
            lambda i: batches[i].write.parquet(f"{staging_dir}/arrival-{i}"),
            range(num_batches),
        )
        files.reveal(spark, staging_dir, pending_dir)
    for i in range(num_batches):
        if not files.exists(spark, f"{inbox}/arrival-{i}"):
            files.reveal(spark, f"{pending_dir}/arrival-{i}", f"{inbox}/arrival-{i}")
        for query in [job.start(read_inbox(spark, inbox, df.schema)) for job in jobs]:
            query.awaitTermination()
