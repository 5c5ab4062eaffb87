"""The site's navigation graph, built from page-to-page transitions.

A transition (step) is a pair of consecutive hits in the same visit whose paths are non-null and
differ. All visits are included, with or without a start time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    nullif,
    posexplode,
    when,
)

from visitmill.functions import visit
from visitmill.operators.groups import join_summaries
from visitmill.operators.joins import HotKeys, salted_join
from visitmill.schema import PAGE_PATH
from visitmill.session import clone_session
from visitmill.sources.scratch import reopen_in_session, materialize

# Target and minimum number of links per task in iterative graph algorithms.
LINKS_PER_TASK = 1_000_000
MIN_LINKS_PER_TASK = 50_000


def iteration_session(
    spark: SparkSession, links: int, links_per_task: int = LINKS_PER_TASK
) -> SparkSession:
    """Clone the session with settings for iterative graph algorithms.

    Every iteration has the same plan and a known size, so AQE is disabled and generated code is reused.
    """
    num_partitions = max(
        links // links_per_task,
        min(links // MIN_LINKS_PER_TASK, spark.sparkContext.defaultParallelism),
        2,
    )
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.codegen.useIdInClassName": False,
    }
    return clone_session(spark, settings)


def count_links(visits: DataFrame, *keep: str) -> DataFrame:
    """Count transitions (``steps``) by ``source``, ``target`` and the columns in ``keep``.

    Hits with no outgoing transition are counted under a null target, so every page appears as a source.
    """
    visit_paths = visits.select(*keep, visit.page_paths().alias("paths"))
    hits = visit_paths.select("*", posexplode("paths").alias("index", "source")).filter(
        col("source").isNotNull()
    )
    target = nullif(get("paths", col("index") + 1), col("source"))
    return hits.groupBy(*keep, "source", target.alias("target")).agg(
        count("*").alias("steps")
    )


def _source_totals(links: DataFrame) -> DataFrame:
    outgoing_count = F.sum(when(col("target").isNotNull(), col("steps")))
    return links.groupBy("source").agg(
        outgoing_count.alias("leaving"), count("target").alias("targets")
    )


def page_transitions(visits: DataFrame) -> DataFrame:
    """Return the transition count for each page pair and its ``share`` of the source's outgoing transitions."""
    links = materialize(count_links(visits).filter(col("target").isNotNull()))
    with_totals = join_summaries(
        links, materialize(_source_totals(links)), ["source"], size="targets"
    )
    return with_totals.select(
        "source", "target", "steps", (col("steps") / col("leaving")).alias("share")
    )


@dataclass(frozen=True)
class PageGraph:
    """Materialized vertex and edge tables for iterative algorithms, with numeric IDs in place of long paths.

    ``pages`` has ``id``, ``pagePath``, the outgoing transition count (``leaving``) and the out-degree (``targets``).
    ``links`` has the ``source`` and ``target`` IDs, their transition count (``steps``) and the source's two totals.
    Transitions are aggregated before any join, so even the front page has only one row per adjacent page,
    and salting spreads those rows across tasks.
    """

    pages: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, visits: DataFrame) -> PageGraph:
        link_counts = materialize(count_links(visits))
        totals = _source_totals(link_counts).withColumnRenamed("source", PAGE_PATH)
        pages = materialize(
            totals.orderBy(PAGE_PATH).withColumn("id", monotonically_increasing_id())
        )
        targets = pages.select(
            col(PAGE_PATH).alias("target"), col("id").alias("target_id")
        )
        links = salted_join(
            link_counts.filter(col("target").isNotNull()), targets, ["target"]
        )
        links = HotKeys.of(link_counts, ["source"]).join(
            links, pages.withColumnRenamed(PAGE_PATH, "source"), ["source"]
        )
        indexed_links = links.selectExpr(
            "id AS source", "target_id AS target", "steps", "leaving", "targets"
        )
        return cls(pages, materialize(indexed_links))

    def in_session(self, session: SparkSession) -> PageGraph:
        return PageGraph(
            reopen_in_session(self.pages, session),
            reopen_in_session(self.links, session),
        )
