"""Frequent pattern mining over visits: co-occurring page pairs and ordered page sequences (routes).

All visits and all of their hits are included, even if the visit has no start time.
"""

import json
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    posexplode,
    position,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    xxhash64,
)

from visitmill.functions import visit
from visitmill.operators.groups import repartition_if_few_splits
from visitmill.operators.joins import salted_join
from visitmill.schema import PAGE_PATH
from visitmill.sources.scratch import materialize


def _min_support_count(total_visits: int, min_visits: int, one_visit_in: int) -> int:
    return max(min_visits, -(-total_visits // one_visit_in))


def _frequent_pairs(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return the id pairs ``a`` < ``b`` whose co-occurrence count (``together``) is at least ``min_support``.

    Each basket has sorted ``ids`` and a visit ``count``. The longest baskets, typically from crawlers, are
    excluded from candidate generation. They are too few to make a pair frequent by themselves, so checking
    them only for the candidates from the other baskets still gives exact results.
    """
    basket_size = size("ids")
    size_cutoff = 0
    excluded_visits = 0
    for length, count in sorted(
        baskets.groupBy(basket_size).sum("count").collect(), reverse=True
    ):
        if excluded_visits + count > min_support // 2:
            size_cutoff = length
            break
        excluded_visits += count

    left_items = baskets.filter(basket_size <= size_cutoff).select(
        "count", "ids", posexplode("ids").alias("index", "a")
    )
    pairs = left_items.select(
        "a", explode(F.slice("ids", col("index") + 2, basket_size)).alias("b"), "count"
    )
    pair_counts = pairs.groupBy("a", "b").agg(F.sum("count").alias("count"))
    candidates = materialize(
        pair_counts.filter(col("count") >= min_support - excluded_visits)
    )
    long_left_items = baskets.filter(basket_size > size_cutoff).select(
        "basket", "count", explode("ids").alias("a")
    )
    long_right_items = long_left_items.select("basket", col("a").alias("b"))
    long_basket_pairs = (
        salted_join(long_left_items, candidates.drop("count"), ["a"])
        .join(long_right_items, ["basket", "b"])
        .drop("basket")
    )
    totals = (
        candidates.unionByName(long_basket_pairs)
        .groupBy("a", "b")
        .agg(F.sum("count").alias("together"))
    )
    return totals.filter(col("together") >= min_support)


def pages_viewed_together(
    visits: DataFrame, min_visits: int = 2, one_visit_in: int = 2000
) -> DataFrame:
    """Return page pairs that co-occur in at least ``min_visits`` visits and one in ``one_visit_in``, with their lift.

    Only individually frequent pages can form a frequent pair, and their number does not grow with the table:
    it is at most ``one_visit_in`` times the mean pages per visit. Visits are pruned to those pages, identical
    ones are merged into a weighted basket, and each task pre-aggregates its pair counts before the shuffle.
    """
    total_visits = visits.count()
    min_support = _min_support_count(total_visits, min_visits, one_visit_in)
    page_sets = repartition_if_few_splits(
        visits.select(sort_array(visit.distinct_pages()).alias("pages"))
    )
    page_counts = (
        page_sets.select(explode_outer("pages").alias(PAGE_PATH))
        .groupBy(PAGE_PATH)
        .agg(F.count(PAGE_PATH).alias("visits"))
    )
    frequent_pages = page_counts.filter(col("visits") >= min_support).orderBy(PAGE_PATH)
    frequent_pages = materialize(
        frequent_pages.withColumn("id", monotonically_increasing_id())
    )
    # Key each page set by a 128-bit hash, so only numbers are shuffled rather than paths.
    basket_key = struct(xxhash64("pages"), xxhash64(lit("again"), "pages")).alias(
        "basket"
    )
    basket_items = page_sets.select(basket_key, "pages").select(
        "basket", explode_outer("pages").alias(PAGE_PATH)
    )
    ids = expr("sort_array(collect_set(id)) AS ids")
    count = expr("count(*) div size(collect_set(id)) AS count")
    baskets = (
        basket_items.join(frequent_pages, PAGE_PATH).groupBy("basket").agg(ids, count)
    )
    pairs = _frequent_pairs(materialize(baskets.filter(size("ids") > 1)), min_support)
    for side in "ab":
        pairs = pairs.join(
            frequent_pages.toDF(f"page_{side}", f"visits_{side}", side), side
        )
    lift = (
        col("together")
        * float(total_visits)
        / (col("visits_a").cast("double") * col("visits_b"))
    )
    return pairs.select(
        "page_a", "page_b", "together", "visits_a", "visits_b", lift.alias("lift")
    )


def _extend_routes(routes: DataFrame) -> DataFrame:
    """Extend each ``route`` by each distinct later page in its ``sequence``, setting ``end`` to the earliest match."""
    suffix_start = col("end") + 1
    next_pages = routes.withColumn(
        PAGE_PATH, explode(array_distinct(split(substr("sequence", suffix_start), "")))
    )
    extended_cols = {
        "route": concat("route", PAGE_PATH),
        "end": position(PAGE_PATH, "sequence", suffix_start),
    }
    return (
        next_pages.filter(col(PAGE_PATH) != "")
        .withColumns(extended_cols)
        .drop(PAGE_PATH)
    )


def frequent_page_sequences(
    visits: DataFrame,
    min_visits: int = 10,
    one_visit_in: int = 100,
    max_length: int = 4,
) -> DataFrame:
    """Return routes of 2 to ``max_length`` pages found in at least ``min_visits`` visits and one in ``one_visit_in``.

    A visit contains a route if it hits its pages in order, with gaps allowed. Visits are pruned to the
    individually frequent pages, of which there are at most ``one_visit_in`` times the mean pages per visit,
    and identical ones are merged into a weighted sequence. As in PrefixSpan, only frequent routes are then
    extended, from their stored end position. Each task pre-aggregates its counts, so a route's visits are
    never collected in one place. Frequent pages are encoded as single characters to keep visits and routes compact.
    """
    min_support = _min_support_count(visits.count(), min_visits, one_visit_in)
    page_counts = (
        visits.select(explode(visit.distinct_pages()).alias(PAGE_PATH))
        .groupBy(PAGE_PATH)
        .count()
    )
    frequent_pages = [
        page for page, _ in page_counts.filter(col("count") >= min_support).collect()
    ]
    page_chars = dict(
        zip(
            frequent_pages,
            map(chr, chain(range(0x21, 0xD800), range(0xE000, 0x110000))),
        )
    )
    page_to_char, char_to_page = (
        from_json(lit(json.dumps(mapping)), "map<string, string>")
        for mapping in (page_chars, {char: page for page, char in page_chars.items()})
    )
    encoded_sequence = array_join(
        transform(visit.page_paths(), lambda path: try_element_at(page_to_char, path)),
        "",
    )
    sequences = materialize(visits.groupBy(encoded_sequence.alias("sequence")).count())

    routes = _extend_routes(
        repartition_if_few_splits(sequences).withColumns(
            {"route": lit(""), "end": lit(0)}
        )
    )
    frequent_routes = []
    for length in range(2, max_length + 1):
        routes = _extend_routes(routes)
        totals = routes.groupBy("route").agg(F.sum("count").alias("visits"))
        frequent_routes.append(materialize(totals.filter(col("visits") >= min_support)))
        if length < max_length:
            routes = materialize(routes.join(frequent_routes[-1], "route", "semi"))
    columns = [
        try_element_at(char_to_page, substring("route", n, 1)).alias(f"page_{n}")
        for n in range(1, max_length + 1)
    ]
    return reduce(DataFrame.union, frequent_routes).select(*columns, "visits")
