"""Cluster similar programs into peer groups for dashboard comparisons."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termhouse.operators.totals import Silver, program_totals
from termhouse.session import run_concurrently
from termhouse.sources.scratch import materialize

RATIOS = {
    "intake_ratio": "new_students",
    "dropout_ratio": "dropouts",
    "graduation_ratio": "graduates",
    "shift_ratio": "shifters_out",
}


def peer_groups(silver: Silver, groups: int = 4, starts: int = 2) -> DataFrame:
    """Cluster programs by k-means on their standardized all-time ratios, keeping the best of ``starts`` runs."""
    programs_df = materialize(
        program_totals(silver, (), ("total_enrolled", *RATIOS.values()))
        .filter("total_enrolled > 0")
        .selectExpr(
            "program_code",
            *(
                f"least({count} / total_enrolled, 1) AS {r}"
                for r, count in RATIOS.items()
            ),
        )
    )
    stats = programs_df.selectExpr(
        *(f"struct(avg({ratio}), stddev_pop({ratio})) AS {ratio}" for ratio in RATIOS)
    ).first()
    standardized = [
        (F.col(ratio) - mean) / stddev
        for ratio, (mean, stddev) in zip(RATIOS, stats)
        if stddev
    ]
    if not standardized:
        return programs_df.withColumn("peer_group", F.lit(0))
    features_df = programs_df.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    estimators = [
        KMeans(k=groups, seed=seed, maxIter=50, tol=0.02, predictionCol="peer_group")
        for seed in range(starts)
    ]
    models = run_concurrently(
        programs_df.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
