"""Deterministic k-means whose cost never exceeds that of equal-frequency binning along one axis.

Points are rows with a unique `id` and an array of coordinates, `point`.
"""

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.series import SlicedSeries, agg_preceding
from quoteloom.session import materialize

# K-means can converge to a poor local minimum, so run it once per seed and keep the best result.
SEEDS = (1, 2, 3)
# A fit converges once no centre moves further than this; failure to converge is an error.
CONVERGENCE_TOLERANCE = 0.002
MAX_ITERATIONS = 100
POINTS_PER_TASK = 1_000_000
MIN_TASKS = 4

Centres = list[list[float]]


def fit_centres(points: DataFrame, k: int) -> Centres:
    """Return `k` sorted cluster centres, or the distinct points if there are at most `k` of them."""
    distinct_points = [
        row.point for row in points.select("point").distinct().take(k + 1)
    ]
    if len(distinct_points) <= k:
        return sorted(distinct_points)
    num_points = points.count()
    num_dims = len(distinct_points[0])
    cost, centres, converged = _best_seeded_fit(points, num_points, k)
    split_cost, split_centres = _best_axis_split(points, num_points, k, num_dims)
    if cost > split_cost:
        centres, converged = split_centres, False
    return sorted(centres if converged else _refine_centres(points, centres))


def nearest_centre(centres: Centres) -> Column:
    """Return the zero-based index of the centre nearest to `point`."""

    def squared_distance(centre: list[float]) -> Column:
        return sum(
            (F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centre)
        )

    distances = F.array(*map(squared_distance, centres)).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _best_seeded_fit(
    points: DataFrame, num_points: int, k: int
) -> tuple[float, Centres, bool]:
    # Seeded sampling depends on partitioning, so derive the partitioning from the data alone.
    partitioned = points.repartition(
        max(MIN_TASKS, num_points // POINTS_PER_TASK), "id"
    ).sortWithinPartitions("id")
    vectors = materialize(
        partitioned.select(array_to_vector(F.col("point")).alias("features"))
    )

    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> tuple[float, Centres, bool]:
        estimator = KMeans(
            k=k,
            seed=seed,
            initSteps=k,
            maxIter=MAX_ITERATIONS,
            tol=CONVERGENCE_TOLERANCE,
        )
        model = estimator.fit(vectors)
        centres = [centre.tolist() for centre in model.clusterCenters()]
        return (
            model.summary.trainingCost,
            centres,
            model.summary.numIter < MAX_ITERATIONS,
        )

    with ThreadPoolExecutor(len(SEEDS)) as pool:
        return min(pool.map(fit, SEEDS))


def _best_axis_split(
    points: DataFrame, num_points: int, k: int, num_dims: int
) -> tuple[float, Centres]:
    exploded = points.select(
        "id", "point", F.posexplode("point").alias("axis", "value")
    )
    ranked = SlicedSeries(["axis"], ["value", "id"], like=exploded).scan(
        exploded, below=agg_preceding("sum", F.lit(1))
    )
    cost = F.count("*") * sum(
        F.var_pop(F.col("point")[axis]) for axis in range(num_dims)
    )
    bins = ranked.groupBy("axis", F.floor(F.col("below") * k / num_points)).agg(
        cost.alias("cost"), _centroid(num_dims)
    )
    return tuple(
        min(
            bins.groupBy("axis")
            .agg(F.sum("cost"), F.collect_list("mean"))
            .drop("axis")
            .collect()
        )
    )


def _refine_centres(points: DataFrame, centres: Centres) -> Centres:
    """Run Lloyd's algorithm from the given centres, since Spark's estimator does not accept initial centres."""
    centres = sorted(centres)
    for _ in range(MAX_ITERATIONS):
        means = dict(
            points.groupBy(nearest_centre(centres))
            .agg(_centroid(len(centres[0])))
            .collect()
        )
        previous, centres = centres, [
            means.get(index, centre) for index, centre in enumerate(centres)
        ]
        if max(map(math.dist, previous, centres)) <= CONVERGENCE_TOLERANCE:
            return centres
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} iterations")


def _centroid(num_dims: int) -> Column:
    return F.array(*[F.avg(F.col("point")[axis]) for axis in range(num_dims)]).alias(
        "mean"
    )
