"""Cluster countries by the weekday distribution of their activations."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    desc,
    lit,
    sqrt,
    struct,
    when,
)

from simtally.functions.measures import total
from simtally.history.facts import SERIES_KEYS, activation_facts
from simtally.sources.files import materialize
from simtally.sources.tables import Source, Tables

SHARES = [f"{day}_share" for day in ("mon", "tue", "wed", "thu", "fri", "sat", "sun")]
# K-means initialization depends on partitioning and row order, so fix both for reproducibility.
_PARTITIONS = 4

Centres = list[list[float]]


def _assign_nearest_centre(profiles_df: DataFrame, centres: Centres) -> DataFrame:
    def distance_to(cluster_no: int, centre: list[float]) -> Column:
        squared_dist = sum(
            (col(name) - share) ** 2 for name, share in zip(SHARES, centre)
        )
        return struct(
            sqrt(squared_dist).alias("distance"), lit(cluster_no).alias("number")
        )

    nearest = array_min(
        array(*(distance_to(*item) for item in enumerate(centres, start=1)))
    )
    return profiles_df.withColumns(
        {"cluster_no": nearest.number, "centre_distance": nearest.distance}
    )


def refine_clusters(
    profiles_df: DataFrame, centres: Centres, clusters: int
) -> DataFrame:
    """Run Lloyd's algorithm until ``clusters`` centres converge, and return the assignments.

    K-means can leave a cluster empty. It is then reseeded with the profile furthest from its centre.
    """
    while True:
        assigned_df = _assign_nearest_centre(profiles_df, centres)
        means_df = assigned_df.groupBy("cluster_no").agg(
            *(F.round(avg(name), 12) for name in SHARES)
        )
        new_centres = [list(row[1:]) for row in sorted(means_df.take(clusters))]
        if len(new_centres) < clusters:
            furthest_df = assigned_df.orderBy(desc("centre_distance"), *SHARES).select(
                *SHARES
            )
            new_centres.append(list(furthest_df.first()))
        elif np.shape(new_centres) == np.shape(centres) and np.allclose(
            new_centres, centres, 0, 1e-9
        ):
            return assigned_df
        centres = new_centres


def country_profile_clusters(
    spark: SparkSession, source: Source, clusters: int = 4, min_activations: int = 50
) -> DataFrame:
    """Cluster the markets' countries by their share of activations on each weekday.

    The same date falls on a different weekday each year. For clusters with a strong weekend effect,
    this alone causes differences in the daily year-over-year comparison.
    """
    activations = col("activations")
    weekday = F.weekday("activation_date")
    profiles_df = materialize(
        activation_facts(Tables.open(spark, source))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum(activations).alias("activations"),
            *(
                (
                    total(when(weekday == day_index, activations)) / F.sum(activations)
                ).alias(name)
                for day_index, name in enumerate(SHARES)
            ),
        )
        .filter(activations >= min_activations)
    )
    clusters = min(clusters, profiles_df.select(*SHARES).distinct().count())
    if clusters < 2:
        return profiles_df.withColumns(
            {"cluster_no": lit(1), "centre_distance": lit(0.0)}
        )

    sorted_df = profiles_df.repartition(_PARTITIONS, *SERIES_KEYS).sortWithinPartitions(
        *SERIES_KEYS
    )
    features_df = sorted_df.withColumn("features", array_to_vector(array(*SHARES)))
    model = KMeans(k=clusters, seed=0, tol=1e-12, maxIter=1000).fit(features_df)
    return refine_clusters(
        profiles_df, [centre.tolist() for centre in model.clusterCenters()], clusters
    )
