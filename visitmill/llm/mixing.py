"""Mix sources to target weights using hash-threshold sampling, without sorting the documents.

Each document gets a deterministic sampling hash (``draw``). A source is repeated for as many full epochs as its
target allows, plus a partial epoch of the documents below a hash threshold. The threshold is found from word-count
histograms by source and hash prefix: only the bucket where the target is reached is refined, using the next bits.
Because the hashes are deterministic, the mix for a smaller budget is a subset of the mix for any larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from visitmill.llm.corpus import WORD_PATTERN, text_or_empty
from visitmill.operators.joins import salted_join
from visitmill.sources.scratch import materialize

DRAW_BITS = 60
BUCKET_BITS = 10


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code-point order with nulls last."""
    cycle_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(cycle)
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", get(lit([float(x) for x in cycle]), cycle_index))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix, with one row per input row and budget.

    A budget is a multiple of the total word count of ``docs``, split by ``weights`` (``source``, ``weight``).
    Each target is capped at ``max_epochs`` times its source's size; the excess goes to the other sources by weight.
    A source deviates from its target by at most half a document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words across all copies),
    ``copies``, ``source`` and ``budget``. Null is treated as a regular source. Sources with no positive weight
    or no words are not sampled. Null and empty texts have size 0. Duplicate rows all count and are sampled together.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    doc_sizes = _compute_doc_sizes(docs, seed)
    mix = salted_join(
        doc_sizes,
        _compute_thresholds(doc_sizes, weights, budgets, max_epochs),
        ["stratum"],
    )
    sampled_words = (_num_copies() * col("size")).alias("taken")
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        _num_copies(),
        "stratum.source",
        "budget",
    )


def build_mixed_corpus(
    docs: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by :func:`mix_sources`: each row of ``docs`` once per copy, with a 1-based ``epoch``.

    An existing ``epoch`` column is replaced. Texts are only filtered by their source's threshold.
    """
    thresholds = _compute_thresholds(
        _compute_doc_sizes(docs, seed), weights, [budget], max_epochs
    )
    rows = docs.select(_stratum(), _sampling_hash(seed), struct("*").alias("row"))
    sampled = salted_join(rows, thresholds, ["stratum"], spread_by=["draw"]).filter(
        _num_copies() > 0
    )
    replicated = sampled.select(
        "row", explode(sequence(lit(1), _num_copies())).alias("epoch")
    )
    return replicated.select(
        col("row").withField("epoch", col("epoch")).alias("row")
    ).select("row.*")


def _stratum() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct("source").alias("stratum")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - DRAW_BITS
    ).alias("draw")


def _num_copies() -> Column:
    return (col("epochs") + (col("draw") < col("threshold")).cast("int")).alias(
        "copies"
    )


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    return materialize(
        docs.select(
            "doc_id", _stratum(), _sampling_hash(seed), word_count.alias("size")
        )
    )


def _compute_thresholds(
    doc_sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute, per source and budget, the full ``epochs`` and the hash ``threshold`` below which a document gets an extra copy."""
    shift = DRAW_BITS - BUCKET_BITS
    histogram = materialize(_build_histogram(doc_sizes, ["stratum"], shift))
    targets = materialize(
        _compute_source_targets(histogram, weights, budgets, max_epochs)
    )
    search_keys = ["stratum", "budget", "wanted"]
    boundary = materialize(
        _find_boundary_bucket(
            histogram.join(
                targets.select(*search_keys).filter(col("wanted") > 0), "stratum"
            )
        )
    )
    while not boundary.filter(col("low") < col("high")).isEmpty():
        bucketed = doc_sizes.withColumn("bucket", shiftright("draw", shift))
        boundary_docs = bucketed.join(
            boundary.select(*search_keys, "bucket"), ["stratum", "bucket"]
        )
        shift -= BUCKET_BITS
        boundary = materialize(
            _find_boundary_bucket(_build_histogram(boundary_docs, search_keys, shift))
        )
    round_up = (2 * col("wanted") >= col("words")).cast("long")
    thresholds = boundary.select(
        "stratum", "budget", (col("low") + round_up).alias("threshold")
    )
    return materialize(
        targets.drop("wanted")
        .join(thresholds, ["stratum", "budget"], "left")
        .fillna({"threshold": 0})
    )


def _build_histogram(
    doc_sizes: DataFrame, keys: Sequence[str], shift: int
) -> DataFrame:
    buckets = doc_sizes.groupBy(*keys, shiftright("draw", shift).alias("bucket"))
    return buckets.agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )


def _find_boundary_bucket(histogram: DataFrame) -> DataFrame:
    """Find the bucket where the cumulative word count passes ``wanted``, and the number of words still needed from it."""
    preceding_words = F.sum("words").over(
        Window.partitionBy("stratum", "budget").orderBy("bucket")
    ) - col("words")
    remaining = histogram.withColumn("wanted", col("wanted") - preceding_words)
    return remaining.filter((col("wanted") >= 0) & (col("wanted") < col("words")))


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and the remaining words (``wanted``).

    Uses water-filling: sources saturate in order of cap / weight. Assuming all earlier sources are saturated gives
    a level (words per unit weight) for the rest, and the highest level is the true one. The windows hold one row per source.
    """
    source_weights = (
        weights.filter(col("weight") > 0)
        .groupBy(_stratum())
        .agg(F.max("weight").alias("weight"))
    )
    sources = (
        histogram.groupBy("stratum")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights, "stratum", "left")
    )
    sources = sources.withColumn(
        "budget", explode(lit(sorted({float(budget) for budget in budgets})))
    )
    size = col("source_size")
    weight = col("weight")
    cap = size * max_epochs
    budget_window = Window.partitionBy("budget")
    saturation_window = budget_window.orderBy(
        (cap / weight).asc_nulls_last(), "stratum"
    )
    allocated = zeroifnull(
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum(weight).over(
        budget_window.orderBy((cap / weight).desc_nulls_first(), desc("stratum"))
    )
    levels = sources.withColumn(
        "level",
        (col("budget") * F.sum(size).over(budget_window) - allocated)
        / remaining_weight,
    )
    targets = levels.withColumn(
        "target", least(cap, zeroifnull(F.max("level").over(budget_window) * weight))
    )
    epochs = zeroifnull(floor(try_divide("target", size))).cast("int")
    remainder = col("target") - epochs * size
    return targets.select(
        "stratum",
        "budget",
        size,
        "target",
        epochs.alias("epochs"),
        remainder.alias("wanted"),
    )
