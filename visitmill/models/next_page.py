"""Next-page prediction for prefetching."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    substring_index,
    when,
)

from visitmill.functions import visit
from visitmill.operators.groups import join_summaries, top_per_group
from visitmill.operators.navigation import count_links
from visitmill.operators.pages import MENU_DEPTH, deepest_section
from visitmill.schema import PAGE_PATH
from visitmill.sources.scratch import materialize

NUM_PREDICTIONS = 3
# Pseudocount added to each context's transition total, so that sparse contexts back off to broader ones.
SMOOTHING_TRANSITIONS = 10

_SITE_CONTEXT = "site"


def _backoff_contexts(page: Column) -> Column:
    """Return contexts from most to least specific: the page without its query string, its menu section, the site."""
    contexts = {
        "page": substring_index(page, "?", 1),
        "section": deepest_section(page, MENU_DEPTH),
    }
    return array(
        *[concat(lit(f"{level} "), value) for level, value in contexts.items()],
        lit(_SITE_CONTEXT),
    )


def train(links: DataFrame) -> DataFrame:
    """Return the most likely targets for each ``context`` as ``options``.

    One extra target is kept because the source page is excluded at prediction time.
    """
    transitions = links.dropna().select(
        explode(_backoff_contexts(col("source"))).alias("context"), "target", "steps"
    )
    fallback = links.select(lit(_SITE_CONTEXT), "source", lit(0))
    counts = materialize(
        transitions.union(fallback)
        .groupBy("context", "target")
        .agg(F.sum("steps").alias("steps"))
    )
    totals = counts.groupBy("context").agg(
        (F.sum("steps") + SMOOTHING_TRANSITIONS).alias("total")
    )
    top_targets = top_per_group(
        counts, ["context"], [desc("steps"), "target"], NUM_PREDICTIONS + 1
    ).join(totals, "context")
    candidate = struct((1 - col("steps") / col("total")).alias("miss_chance"), "target")
    return top_targets.groupBy("context").agg(
        collect_list(candidate).alias("options"), F.max("total").alias("total")
    )


def predict(model: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the most likely next pages across each ``source`` page's contexts as ``guesses``.

    Source pages must be distinct but need not have been seen in training.
    """
    contexts = pages.withColumn("context", explode(_backoff_contexts(col("source"))))
    candidates = join_summaries(contexts, model, ["context"], size="total", how="left")
    targets = array_distinct(sort_array(flatten(collect_list("options")))["target"])
    predictions = F.slice(array_remove(targets, col("source")), 1, NUM_PREDICTIONS)
    return candidates.groupBy(*pages.columns).agg(predictions.alias("guesses"))


def evaluate(visits: DataFrame, cutoff: date) -> DataFrame:
    """Train on visits before ``cutoff`` and count test transitions (``steps``) and ``correct`` predictions per page."""
    split_visits = visits.withColumn("is_past", visit.starts_before(cutoff)).dropna(
        subset="is_past"
    )
    links = materialize(count_links(split_visits, "is_past"))
    test_links = (
        links.filter(~col("is_past")).dropna().withColumnRenamed("steps", "taken")
    )
    pages = test_links.groupBy("source").agg(F.sum("taken").alias("steps"))
    predictions = materialize(
        predict(materialize(train(links.filter("is_past"))), pages)
    )
    prediction_columns = [
        get("guesses", index).alias(f"guess_{index + 1}")
        for index in range(NUM_PREDICTIONS)
    ]
    correct_count = when(
        array_contains("guesses", col("target")), col("taken")
    ).otherwise(0)
    return (
        join_summaries(test_links, predictions, ["source"], size="steps")
        .groupBy(col("source").alias(PAGE_PATH), "steps", *prediction_columns)
        .agg(F.sum(correct_count).alias("correct"))
    )
