"""Recommendations of unseen pages based on what similar visitors have viewed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    struct,
    zeroifnull,
)

from visitmill.functions import visit
from visitmill.operators.groups import (
    join_summaries,
    repartition_if_few_splits,
    top_per_group,
)
from visitmill.operators.joins import salted_join
from visitmill.operators.ordered import sort_into_slices, with_positions
from visitmill.operators.pages import MENU_DEPTH, deepest_section
from visitmill.schema import PAGE_PATH, VISITOR_ID
from visitmill.sources.scratch import materialize

# Ranks of seen pages are stored in a bitmap with this many bits per block. Nearly all visitors need only one block.
_RANKS_PER_BLOCK = 64


def _visitor_preferences(views: DataFrame) -> DataFrame:
    """Return each visitor's ``visits`` and page ``views`` counts and their most viewed section (``circle``)."""
    pages = views.select(VISITOR_ID, posexplode("pages").alias("index", PAGE_PATH))
    sections = pages.groupBy(
        VISITOR_ID, deepest_section(col(PAGE_PATH), MENU_DEPTH).alias("section")
    ).agg(count("*").alias("views"), count_if(col("index") == 0).alias("visits"))
    # Break ties by depth, since a deeper section is more informative about the visitor.
    top_section = F.max(struct("views", regexp_count("section", lit("/")), "section"))[
        "section"
    ]
    totals = [F.sum(name).alias(name) for name in ("visits", "views")]
    return sections.groupBy(VISITOR_ID).agg(top_section.alias("circle"), *totals)


def _top_unseen_pages(
    preferences: DataFrame, seen: DataFrame, votes: DataFrame, top_k: int
) -> DataFrame:
    """Find each visitor's ``top_k`` pages not in ``seen``, searching the full ranking of their cohort (``circle``).

    Returns ``rank`` and the page, which is null past the end of the ranking. The results lie within the first
    ``views + top_k`` positions, so the search needs no more rows per visitor than that visitor has views.
    """
    ranking = with_positions(
        sort_into_slices(votes, ["circle", desc("votes"), PAGE_PATH]), "circle"
    )
    ranking = materialize(
        ranking.select("circle", PAGE_PATH, (col("position") - 1).alias("place"))
    )
    top_pages = materialize(ranking.filter(col("place") < _RANKS_PER_BLOCK))

    def join_ranking(
        df: DataFrame, needs_full_ranking: Column, join_key: str
    ) -> DataFrame:
        top_matches = salted_join(
            df.filter(~needs_full_ranking), top_pages, ["circle", join_key], "left"
        )
        return top_matches.union(
            salted_join(
                materialize(df.filter(needs_full_ranking).distinct()),
                ranking,
                ["circle", join_key],
                "left",
            )
        )

    block = floor(zeroifnull("place") / _RANKS_PER_BLOCK)
    is_multi_block = col("views") + top_k > _RANKS_PER_BLOCK
    mask = expr(f"shiftleft(1L, int(place % {_RANKS_PER_BLOCK}))")
    seen_bits = join_ranking(seen, is_multi_block, PAGE_PATH).select(
        VISITOR_ID, "circle", block.alias("row"), zeroifnull(mask).alias("bits")
    )
    all_blocks = explode(
        sequence(lit(0), floor((col("views") + top_k) / _RANKS_PER_BLOCK))
    )
    empty_blocks = preferences.filter(is_multi_block).select(
        VISITOR_ID, "circle", all_blocks, lit(0)
    )
    bitmaps = (
        seen_bits.union(empty_blocks)
        .groupBy(VISITOR_ID, "circle", "row")
        .agg(bit_or("bits").alias("bits"))
    )
    top_blocks = top_per_group(
        bitmaps.filter(col("bits") != -1), [VISITOR_ID], ["row"], top_k
    )
    num_unseen = _RANKS_PER_BLOCK - bit_count("bits")
    top_blocks = materialize(
        top_blocks.withColumn(
            "rank",
            F.sum(num_unseen).over(Window.partitionBy(VISITOR_ID).orderBy("row"))
            - num_unseen
            + 1,
        )
    )
    offsets = sequence(
        lit(0), least(bit_count("bits") + top_k, lit(_RANKS_PER_BLOCK)) - 1
    )
    unset_bits = top_blocks.select(
        "*",
        posexplode(
            F.filter(offsets, lambda offset: bit_get("bits", offset) == 0)
        ).alias("nth", "gap"),
    )
    positions = unset_bits.selectExpr(
        VISITOR_ID,
        "circle",
        "int(rank + nth) AS rank",
        f"row * {_RANKS_PER_BLOCK} + gap AS place",
    )
    unseen_pages = join_ranking(
        positions.filter(col("rank") <= top_k),
        col("place") >= _RANKS_PER_BLOCK,
        "place",
    )
    return unseen_pages.select(VISITOR_ID, "rank", PAGE_PATH)


def recommend_pages(visits: DataFrame, top_k: int = 5) -> DataFrame:
    """Recommend ``top_k`` unseen pages per visitor, ranked from 1, or fewer if ``visits`` has no more unseen pages.

    Visitors with the same most viewed section form a cohort (``circle``), whose pages are ranked by weighted votes.
    Each visitor has a total weight of one, split across their visits, so bots cannot dominate the ranking.
    Visitors get their cohort's top unseen pages, backfilled from the global ranking only if those run out.
    """
    views = visits.filter(col(VISITOR_ID).isNotNull()).select(
        VISITOR_ID, visit.distinct_pages().alias("pages")
    )
    preferences = materialize(_visitor_preferences(repartition_if_few_splits(views)))
    seen = materialize(
        join_summaries(views, preferences, [VISITOR_ID], size="visits")
    ).withColumn(PAGE_PATH, explode("pages"))
    # Decimal sums are independent of summation order, which keeps ties deterministic.
    votes = materialize(
        seen.groupBy("circle", PAGE_PATH).agg(
            F.sum((1 / col("visits")).cast("decimal(18,17)")).alias("votes")
        )
    )
    recommended = materialize(
        _top_unseen_pages(preferences, seen.drop("pages"), votes, top_k)
    )

    incomplete = (
        recommended.filter(col(PAGE_PATH).isNull())
        .groupBy(VISITOR_ID)
        .agg((F.min("rank") - 1).alias("offered"))
    )
    recommended = recommended.dropna()
    fallback_visitors = materialize(
        preferences.join(materialize(incomplete), VISITOR_ID).withColumn(
            "circle", lit("")
        )
    )
    if fallback_visitors.isEmpty():
        return recommended
    excluded = join_summaries(
        seen.select(VISITOR_ID, PAGE_PATH).union(recommended.drop("rank")),
        fallback_visitors,
        [VISITOR_ID],
        size="views",
    )
    global_votes = votes.groupBy(lit("").alias("circle"), PAGE_PATH).agg(
        F.sum("votes").alias("votes")
    )
    fallback_pages = (
        _top_unseen_pages(
            fallback_visitors, materialize(excluded.distinct()), global_votes, top_k
        )
        .dropna()
        .join(fallback_visitors, VISITOR_ID)
    )
    fallback_pages = fallback_pages.select(
        VISITOR_ID, (col("rank") + col("offered")).alias("rank"), PAGE_PATH
    )
    return recommended.union(fallback_pages.filter(col("rank") <= top_k))
