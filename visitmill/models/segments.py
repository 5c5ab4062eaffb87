"""Visitor segmentation by visit frequency, depth and duration."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    floor,
    lit,
    log1p,
    stddev_pop,
    zeroifnull,
)

from visitmill.functions import visit
from visitmill.models.fitting import fit_until_converged
from visitmill.schema import VISITOR_ID
from visitmill.sources.scratch import materialize

_MEASURES = ("visits", "hits", "total_ms")

# Grid cell width in standard deviations. For fitting, the visitors in each cell become one weighted point.
GRID_STEP = 0.02


def visitor_segments(
    visits: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each visitor's ``visits``, ``hits``, ``total_ms`` and a k-means ``segment`` on their standardized logs.

    K-means iterates over grid cells, whose number grows very slowly with the number of visitors. Only the
    aggregation into cells and the final cluster assignment process every visitor.
    """
    totals = materialize(
        visits.filter(F.col(VISITOR_ID).isNotNull())
        .groupBy(VISITOR_ID)
        .agg(
            count("*").alias("visits"),
            F.sum(visit.hit_count()).alias("hits"),
            F.sum(visit.time_spent_ms()).alias("total_ms"),
        )
    )
    log_features = [log1p(name) for name in _MEASURES]
    stats = totals.agg(
        *[array(zeroifnull(avg(col)), stddev_pop(col)) for col in log_features]
    ).first()
    scaled = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    cells = materialize(
        totals.groupBy(*[floor(col / GRID_STEP) for col in scaled])
        .agg(array(*map(avg, scaled)).alias("mean"), count("*").alias("weight"))
        .select("mean", "weight")
    )
    if cells.isEmpty():
        return totals.withColumn("segment", lit(0))
    kmeans = KMeans(
        k=num_segments, weightCol="weight", seed=seed, tol=GRID_STEP / 2, solver="row"
    )
    model = fit_until_converged(
        kmeans, cells.withColumn("features", array_to_vector("mean"))
    )
    centroids = np.array(model.clusterCenters()).tolist()
    distances = array(
        *[
            sum((col - value) ** 2 for col, value in zip(scaled, centroid))
            for centroid in centroids
        ]
    )
    return totals.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
