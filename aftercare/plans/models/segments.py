"""Cluster members by their utilization of each service group."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercare.functions.claims import OTHER_SERVICE, STAY_TYPES, service_group
from aftercare.parallel import parallel_map
from aftercare.plans.models.regression import ConvergenceError
from aftercare.sources.workspace import checkpoint

_LINE_COUNT_GROUPS = {
    f"{name}_lines": group
    for name, group in (STAY_TYPES | {"other": OTHER_SERVICE}).items()
}
_TOLERANCE = 5e-3


def cluster_members_by_utilization(
    claims: DataFrame,
    members: DataFrame,
    num_segments: int = 5,
    starts: int = 3,
    max_steps: int = 10_000,
) -> DataFrame:
    """Return each known member's claim line counts by service group, and a k-means ``segment`` on the log counts.

    Many members have identical counts, so the model is fitted to distinct feature vectors weighted by frequency.
    The lowest-cost model of ``starts`` runs is kept. Raises ``ConvergenceError`` if any run reaches ``max_steps``.
    """
    # Avoid a semi join: Spark would push it below the aggregation and send all lines of a skewed member ID to one task.
    utilization = checkpoint(
        claims.withColumn("service_group", service_group())
        .groupBy("member_id")
        .agg(
            *[
                F.count_if(F.col("service_group") == group).alias(name)
                for name, group in _LINE_COUNT_GROUPS.items()
            ]
        )
        .join(members.select("member_id").distinct(), "member_id")
    )
    features = array_to_vector(F.array(*map(F.log1p, _LINE_COUNT_GROUPS)))
    train_df = checkpoint(
        utilization.groupBy(*_LINE_COUNT_GROUPS)
        .count()
        .withColumn("features", features)
    )
    if train_df.isEmpty():
        return utilization.withColumn("segment", F.lit(0))

    def fit(seed: int):
        kmeans = KMeans(k=num_segments, seed=seed, maxIter=max_steps, tol=_TOLERANCE)
        model = kmeans.setWeightCol("count").setPredictionCol("segment").fit(train_df)
        if model.summary.numIter >= max_steps:
            raise ConvergenceError(f"The segments did not settle in {max_steps} steps")
        return model

    best_model = min(
        parallel_map(claims.sparkSession, fit, range(starts)).values(),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(utilization.withColumn("features", features)).drop(
        "features"
    )
