"""Audience breakdowns by operating system, browser, device category, country and source.

Strings are compared without normalization, and null is treated as a distinct value.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    concat,
    count,
    count_if,
    explode,
    first,
    lit,
    lpad,
    pmod,
    sequence,
    when,
    xxhash64,
)

from visitmill.functions import visit
from visitmill.functions.clock import (
    DAY,
    HOUR,
    local_day,
    local_time,
    month_label,
    month_start,
    time_label,
)
from visitmill.functions.visit import DIMENSIONS
from visitmill.operators.joins import HotKeys
from visitmill.schema import START, VISITOR_ID

# Bit flag for each axis of the audience cube, in the order used by its ``grain`` column.
_AXIS_BITS = {"month": 0b1000, "country": 0b0100, "category": 0b0010, "source": 0b0001}
_ALL_AXES = sum(_AXIS_BITS.values())
# Target number of visits per task in the cube's per-visitor aggregation, to bound task memory.
VISITS_PER_TASK = 100_000


def daily_breakdown(visits: DataFrame, dimension: str) -> DataFrame:
    """Return the ``count`` of visits by local day (``time``) and the given ``dimension``."""
    keys = [local_day(START).alias("time"), col(DIMENSIONS[dimension]).alias(dimension)]
    return (
        visits.filter(visit.has_valid_start())
        .groupBy(*keys)
        .count()
        .withColumn("time", time_label("time", DAY))
    )


def breakdowns(
    visits: DataFrame, period: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Return the ``count`` of visits by ``period``, ``dimension`` (a key of ``fields``) and ``value`` in one scan."""
    wide = visits.filter(visit.has_valid_start()).select(
        period.alias("period"),
        *[col(field).alias(name) for name, field in fields.items()],
    )
    return (
        wide.unpivot("period", list(fields), "dimension", "value")
        .groupBy("period", "dimension", "value")
        .count()
    )


def device_visits_hourly(visits: DataFrame) -> DataFrame:
    """Count visits per local hour for each operating system and each browser."""
    counts = breakdowns(
        visits,
        local_time(START, HOUR),
        {name: DIMENSIONS[name] for name in ("os", "browser")},
    )
    return counts.select(
        "dimension",
        time_label("period", HOUR).alias("time"),
        col("value").alias("name"),
        col("count").alias("num"),
    )


def dimension_values(visits: DataFrame) -> DataFrame:
    """Return each dimension's distinct values with the first day, last day and number of days they occur."""
    return (
        breakdowns(visits, local_day(START), DIMENSIONS)
        .groupBy("dimension", "value")
        .agg(
            F.min("period").alias("first_day"),
            F.max("period").alias("last_day"),
            count("*").alias("days"),
        )
    )


def pivot_days(counts: DataFrame, dimension: str, days: Sequence[date]) -> DataFrame:
    """Pivot a :func:`daily_breakdown` to one row per value and one ``dYYYYMMDD`` column per day (null if no visits)."""
    cells = counts.withColumn("time", concat(lit("d"), "time"))
    columns = [f"d{day:%Y%m%d}" for day in days]
    return (
        cells.filter(col("time").isin(columns))
        .groupBy(dimension)
        .pivot("time", columns)
        .sum("count")
    )


def country_day_matrix(visits: DataFrame, days: Sequence[date]) -> DataFrame:
    """Count visits per country, with one column for each of the consecutive ``days``."""
    counts = daily_breakdown(
        visits.filter(visit.starts_between(days[0], days[-1])), "country"
    )
    return pivot_days(counts, "country", days)


def _expand_grouping_sets(cells: DataFrame, axis_mask: Column) -> DataFrame:
    """Replicate each cell for every subset of the axes in ``axis_mask``, marking those axes as rolled up."""
    subset = col("subset")
    subsets = cells.withColumn("subset", explode(sequence(lit(0), lit(_ALL_AXES))))
    masked_axes = {
        name: when(subset.bitwiseAND(bit) == 0, col(name))
        for name, bit in _AXIS_BITS.items()
    }
    grouping_id = col("totalled").bitwiseOR(subset)
    return subsets.filter(subset.bitwiseAND(axis_mask) == subset).withColumns(
        {**masked_axes, "totalled": grouping_id}
    )


def _with_varying_axes(cells: DataFrame, busiest: HotKeys, tasks: int) -> DataFrame:
    """Add ``varying``, a bitmask of the axes on which a visitor's cells differ.

    The hot visitor keys in ``busiest`` are salted, so their cells cannot be compared within one task.
    All their axes are treated as varying.
    """
    num_buckets = busiest.parts([VISITOR_ID])
    visitor_window = Window.partitionBy(VISITOR_ID, "part")
    diff_bits = [
        when(col(name).eqNullSafe(first(name).over(visitor_window)), 0).otherwise(bit)
        for name, bit in _AXIS_BITS.items()
    ]
    return (
        cells.withColumns(
            {
                "part": pmod(xxhash64(*_AXIS_BITS), num_buckets),
                "is_busy": num_buckets > 1,
            }
        )
        .repartition(tasks, VISITOR_ID, "part")
        .withColumn("differing", sum(diff_bits))
        .withColumn(
            "varying",
            when(col("is_busy"), _ALL_AXES).otherwise(
                bit_or("differing").over(visitor_window)
            ),
        )
    )


def audience_cube(visits: DataFrame) -> DataFrame:
    """Build a cube of visits, exact distinct visitors, bounces and mean seconds by month, country, category and source.

    ``grain`` has a ``1`` for each axis the row is grouped by and a ``0`` for each rolled-up axis,
    which distinguishes subtotals from null values in the data.

    Visits are first aggregated per visitor at the finest grain. A rollup can double-count a visitor only along
    an axis on which that visitor's cells differ, so only those axes are rolled up per visitor; the others are
    rolled up after aggregating across visitors. Expanding the grouping sets multiplies a task's rows after Spark
    has sized it, so the partition count is derived from the number of visits.
    """
    axes = {
        "month": month_start(local_day(START)),
        "country": col(DIMENSIONS["country"]),
        "category": col(DIMENSIONS["category"]),
        "source": col("trafficSource.source"),
    }
    measures = {
        "visits": count("*"),
        "bounces": count_if(visit.is_bounce()),
        "engaged": count(visit.engaged_ms()),
        "total_ms": F.sum(visit.engaged_ms().cast("double")),
    }
    sums = [F.sum(name).alias(name) for name in measures]
    cells = (
        visits.filter(visit.has_valid_start())
        .groupBy(VISITOR_ID, *[value.alias(name) for name, value in axes.items()])
        .agg(
            *[value.alias(name) for name, value in measures.items()],
            lit(0).alias("totalled"),
        )
    )
    num_partitions = max(
        visits.count() // VISITS_PER_TASK,
        int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    varying = col("varying")
    is_hot = col("is_busy")
    partial_cube = (
        _expand_grouping_sets(
            _with_varying_axes(cells, HotKeys.of(visits, [VISITOR_ID]), num_partitions),
            varying,
        )
        .groupBy(VISITOR_ID, "part", is_hot, varying, "totalled", *axes)
        .agg(*sums)
        .groupBy(when(is_hot, col(VISITOR_ID)), is_hot, varying, "totalled", *axes)
        .agg(when(is_hot, 1).otherwise(count("*")).alias("visitors"), *sums)
        .groupBy(varying, "totalled", *axes)
        .agg(F.sum("visitors").alias("visitors"), *sums)
    )
    grouped = _expand_grouping_sets(partial_cube, _ALL_AXES - varying).groupBy(
        "totalled", *axes
    )
    return grouped.agg(F.sum("visitors").alias("visitors"), *sums).select(
        lpad(F.bin(_ALL_AXES - col("totalled")), len(axes), "0").alias("grain"),
        month_label("month").alias("month"),
        "country",
        "category",
        "source",
        "visits",
        "visitors",
        "bounces",
        visit.mean_seconds(col("total_ms"), col("engaged")).alias("mean_seconds"),
    )
