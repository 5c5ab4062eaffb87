"""PageRank over the graph of page transitions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from visitmill.operators.navigation import LINKS_PER_TASK, PageGraph, iteration_session
from visitmill.schema import PAGE_PATH
from visitmill.sources.scratch import reliable_checkpoint

# Number of iterations to run before truncating the lineage and checking for convergence.
ITERATIONS_PER_CHECKPOINT = 5
# A page's links are split into shards of bounded size; only the largest hubs have more than one.
_JOIN_KEY = ["id", "shard"]


def _build_adjacency_shards(
    graph: PageGraph, damping: float, links_per_task: int
) -> DataFrame:
    """Group the outgoing ``links`` of each page ``id`` into ``shards`` adjacency lists of bounded size.

    The result is checkpointed and stays partitioned by the join key. Each page also gets a zero-weight
    self-loop, so it appears in the output of every iteration.
    """
    links = graph.links.select(
        "source", "target", damping * col("steps") / col("leaving"), "targets"
    )
    self_loops = graph.pages.select(
        "id", col("id").alias("target"), lit(0.0).alias("part"), "targets"
    )
    num_shards = floor(col("targets") / links_per_task) + 1
    grouped = (
        self_loops.union(links)
        .withColumn("shard", pmod(xxhash64("target"), num_shards))
        .groupBy(*_JOIN_KEY)
    )
    adjacency = grouped.agg(
        collect_list(struct("target", "part")).alias("links"),
        F.max(num_shards).alias("shards"),
    )
    return reliable_checkpoint(adjacency)


def _propagate_weights(weights: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Propagate each page's ``weight`` along its links for one iteration; ``before`` holds the previous weight."""
    weights = weights.withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
    weighted_shards = adjacency.join(
        weights.select(*_JOIN_KEY, "weight").hint("shuffle_hash"), _JOIN_KEY
    )
    contributions = weighted_shards.select(
        col("id").alias("source"), "weight", "shards", inline("links")
    )
    is_self_loop = col("source") == col("target")
    return contributions.groupBy(col("target").alias("id")).agg(
        (1 + F.sum(col("weight") * col("part"))).alias("weight"),
        F.max(when(is_self_loop, col("weight"))).alias("before"),
        F.max(when(is_self_loop, col("shards"))).alias("shards"),
    )


def page_importance(
    visits: DataFrame,
    damping: float = 0.85,
    max_error: float = 0.01,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Compute each page's PageRank ``score``, weighting links by their observed transition counts.

    A page's weight is 1 plus ``damping`` times its incoming weight. Teleportation, including from dangling
    pages, is uniform, so normalizing the weights to sum to 1 accounts for it.
    Iteration continues until every page's relative error is within ``max_error``. Iterations shuffle
    only partial sums of weights, never the links, and a page with more than ``links_per_task`` targets
    has its links sharded across several tasks.
    """
    graph = PageGraph.of(visits)
    (num_links,) = graph.pages.agg(zeroifnull(F.sum("targets"))).first()
    session = iteration_session(visits.sparkSession, num_links, links_per_task)
    adjacency = _build_adjacency_shards(
        graph.in_session(session), damping, links_per_task
    )

    uniform_weight = 1 / (1 - damping)
    weights = adjacency.groupBy("id").agg(
        lit(uniform_weight).alias("weight"), F.max("shards").alias("shards")
    )
    while True:
        for _ in range(ITERATIONS_PER_CHECKPOINT):
            weights = _propagate_weights(weights, adjacency)
        weights = reliable_checkpoint(weights)
        max_change, total_weight = weights.agg(
            F.max(F.abs(1 - col("before") / col("weight"))), F.sum("weight")
        ).first()
        # Error bound: a relative change can recur until damping reduces the total to one page's weight, then it decays.
        if (
            total_weight is None
            or max_change * (math.log(total_weight, 1 / damping) + uniform_weight)
            <= max_error
        ):
            return graph.pages.join(weights, "id").select(
                PAGE_PATH, (col("weight") / lit(total_weight)).alias("score")
            )
