"""Referral flow: visits from each day's top sources to its top landing pages, with the rest grouped as "other"."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    first,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from visitmill.functions import visit
from visitmill.functions.clock import local_day
from visitmill.operators.groups import top_per_group
from visitmill.schema import START

# Number of top names to keep per side, and the labels that replace all other names.
TOP_NAMES = 5
OTHER_LABELS = {"source": "other source", "target": "other target"}


def count_referrals(visits: DataFrame) -> DataFrame:
    """Count visits (``value``) per ``day``, referral label (``source``) and landing page (``target``)."""
    keys = [
        local_day(START).alias("day"),
        visit.referral_label().alias("source"),
        visit.landing_page().alias("target"),
    ]
    return (
        visits.filter(visit.has_valid_start())
        .groupBy(*keys)
        .agg(count("*").alias("value"))
    )


def name_totals(counts: DataFrame) -> DataFrame:
    """Sum the ``visits`` of each non-null ``name`` per ``day`` and ``side`` (source or target)."""
    endpoints = array(
        *[
            struct(lit(side).alias("side"), col(side).alias("name"))
            for side in OTHER_LABELS
        ]
    )
    unpivoted = counts.select("day", "value", inline(endpoints)).filter(
        col("name").isNotNull()
    )
    return unpivoted.groupBy("day", "side", "name").agg(F.sum("value").alias("visits"))


def rank_totals(totals: DataFrame, limit: int = TOP_NAMES) -> DataFrame:
    """Return the top :func:`name_totals` per day and side with their ``rank``; ties are broken by ascending name."""
    return top_per_group(totals, ["day", "side"], [desc("visits"), "name"], limit)


def rank_names(counts: DataFrame, limit: int = TOP_NAMES) -> DataFrame:
    """Return each day's top sources and landing pages by visit count."""
    return rank_totals(name_totals(counts), limit)


def _leaders(ranked: DataFrame) -> DataFrame:
    """Return one row per day, with ``top_source`` and ``top_target`` as arrays in rank order."""

    def collect_ranked_names(side: str) -> Column:
        return sort_array(
            collect_list(when(col("side") == side, struct("rank", "name")))
        )["name"]

    return ranked.groupBy("day").agg(
        *[collect_ranked_names(side).alias(f"top_{side}") for side in OTHER_LABELS]
    )


def _group_unranked_as_other(
    counts: DataFrame, ranked: DataFrame | None = None
) -> DataFrame:
    label_cols = {
        side: when(array_contains(f"top_{side}", col(side)), col(side)).otherwise(
            other_label
        )
        for side, other_label in OTHER_LABELS.items()
    }
    # The broadcast stays small: ten names per day, regardless of the number of visits, sources and pages.
    return counts.join(
        broadcast(_leaders(ranked or rank_names(counts))), "day"
    ).withColumns(label_cols)


def flow_links(counts: DataFrame, ranked: DataFrame | None = None) -> DataFrame:
    """Aggregate :func:`count_referrals`, grouping names not in ``ranked`` (default: the daily top five) as "other"."""
    return (
        _group_unranked_as_other(counts, ranked)
        .groupBy("day", "source", "target")
        .agg(F.sum("value").alias("value"))
    )


def flow_documents(counts: DataFrame) -> DataFrame:
    """Build one row per ``day`` with up to 12 ``nodes`` and 36 ``links``.

    The nodes are the top sources, the top targets and the two "other" labels; a name on both sides is listed twice.
    """
    names = concat("top_source", "top_target").alias("names")
    links = (
        _group_unranked_as_other(counts)
        .groupBy("day", names, "source", "target")
        .agg(F.sum("value").alias("value"))
    )
    link_list = sort_array(collect_list(struct("source", "target", "value")))
    return (
        links.groupBy("day", "names")
        .agg(link_list.alias("links"))
        .select("day", _nodes(col("names")), "links")
    )


def day_document(visits: DataFrame, day: date) -> DataFrame:
    """Build the flow document for ``day``; a day without visits has no links and only the "other" nodes."""
    documents = flow_documents(
        count_referrals(visits.filter(visit.starts_between(day, day)))
    )
    return documents.agg(
        lit(day).alias("day"),
        coalesce(first("nodes"), _nodes(array())).alias("nodes"),
        coalesce(first("links"), array()).alias("links"),
    )


def _nodes(names: Column) -> Column:
    node_names = concat(names, lit(list(OTHER_LABELS.values())))
    return transform(node_names, lambda name: struct(name.alias("name"))).alias("nodes")
