"""Modularity-based community detection on the graph of page transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from visitmill.operators.joins import HotKeys, salted_join
from visitmill.operators.navigation import PageGraph, iteration_session
from visitmill.operators.pages import MENU_DEPTH, deepest_section
from visitmill.schema import PAGE_PATH
from visitmill.sources.scratch import materialize, materialize_and_count


def _apply_merges(
    df: DataFrame, columns: list[str], merges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Remap the community IDs in ``columns`` according to ``merges``.

    The original IDs are kept until all joins are done, since salting needs them to spread a hot key's rows.
    """
    joined = df
    for name in columns:
        joined = hot_keys.join(
            joined,
            merges.selectExpr(f"area AS `{name}`", f"`into` AS new_{name}"),
            [name],
            "left",
        )
    return joined.withColumns(
        {name: coalesce(f"new_{name}", name) for name in columns}
    ).select(*df.columns)


def _find_best_merges(
    edges: DataFrame, total_weight: int, hot_keys: HotKeys
) -> DataFrame:
    """Return the merges that increase modularity, as pairs of community (``area``) and target (``into``).

    A community's candidate is the neighbour with the highest modularity gain, provided that neighbour has the
    higher weighted degree (ties broken by ID). A merge is accepted only if its target is not also merging:
    chained merges would collapse communities into that of the front page.
    """
    degree_shares = edges.groupBy("area").agg(
        (F.sum("steps") / total_weight).alias("share")
    )
    gain = 2 * (col("steps") / total_weight - col("share") * col("other_share"))
    has_higher_degree = struct(
        col("other_share").alias("share"), col("other").alias("area")
    ) > struct("share", "area")
    candidate = struct(
        gain.alias("gain"),
        col("other").alias("into"),
        has_higher_degree.alias("is_busier"),
    )
    with_degrees = hot_keys.join(
        edges.filter(col("area") != col("other")), degree_shares, ["area"]
    )
    with_degrees = hot_keys.join(
        with_degrees, degree_shares.toDF("other", "other_share"), ["other"]
    )
    best_candidates = (
        with_degrees.filter(gain > 0)
        .groupBy("area")
        .agg(F.max(candidate).alias("best"))
    )
    proposals = best_candidates.filter("best.is_busier").select("area", "best.into")
    return hot_keys.join(
        proposals, proposals.select(col("area").alias("into")), ["into"], "left_anti"
    ).select("area", "into")


def find_areas(graph: PageGraph) -> DataFrame:
    """Assign each page a community (``area``) by merging communities in parallel until modularity stops improving.

    Transitions are treated as undirected edges, and a community is identified by the ID of its seed page. Each
    pass runs on the contracted community graph, which shrinks quickly, and salts the edges of its hubs.
    The merges are then resolved in reverse order, so the pages are joined only once.
    """
    num_links, total_weight = graph.links.agg(count("*"), 2 * F.sum("steps")).first()
    session = iteration_session(graph.links.sparkSession, 2 * num_links)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    directed_edges = graph.in_session(session).links.selectExpr(
        "source AS area", "target AS other", "steps"
    )
    edges = directed_edges.union(directed_edges.select("other", "area", "steps"))
    merge_history = []
    while True:
        edges = materialize(
            edges.groupBy("area", "other").agg(F.sum("steps").alias("steps"))
        )
        hot_keys = HotKeys.of(edges, ["area"])
        merges, num_merges = materialize_and_count(
            _find_best_merges(edges, total_weight or 1, hot_keys)
        )
        if not num_merges:
            break
        merge_history.append((merges, hot_keys))
        edges = _apply_merges(edges, ["area", "other"], merges, hot_keys)
    for earlier_merges, hot_keys in reversed(merge_history):
        merges = materialize(
            _apply_merges(earlier_merges, ["into"], merges, hot_keys).unionByName(
                merges
            )
        )
    assignments = graph.pages.join(merges.withColumnRenamed("area", "id"), "id", "left")
    return assignments.withColumn("area", coalesce("into", "id")).drop("into")


def page_communities(visits: DataFrame) -> DataFrame:
    """Return each page with its ``community``, labelled by the seed page's path, and the community's page count.

    ``section`` is the page's menu section, and ``main_section`` is the section with the most outgoing transitions
    in the community. A mismatch indicates a page that is browsed separately from the rest of its menu section.
    """
    assignments = materialize(
        find_areas(PageGraph.of(visits)).withColumn(
            "section", deepest_section(col(PAGE_PATH), MENU_DEPTH)
        )
    )
    sections = assignments.groupBy("area", "section").agg(
        count("*").alias("pages"),
        F.sum("leaving").alias("steps"),
        F.max(when(col("id") == col("area"), col(PAGE_PATH))).alias("centre"),
    )
    communities = sections.groupBy("area").agg(
        F.max("centre").alias("community"),
        F.sum("pages").alias("community_pages"),
        F.max(struct("steps", "section"))["section"].alias("main_section"),
    )
    return salted_join(assignments, communities, ["area"]).select(
        PAGE_PATH, "community", "community_pages", "section", "main_section"
    )
