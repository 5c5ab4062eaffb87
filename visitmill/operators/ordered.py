"""Row numbers and running aggregates within groups of any size.

A window function processes a whole group in one task. These operators instead range-partition the rows
into slices of roughly equal size, regardless of group boundaries, compute within each slice, and carry
one aggregate per slice and group forward to later slices. The sort key should be unique, since rows
with equal keys always land in the same slice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from visitmill.sources.scratch import reliable_checkpoint, materialize

SLICE_COLUMN = "slice_no"
ROW_ID_COLUMN = "row_id"

Order = Sequence[Column | str]


def sort_into_slices(rows: DataFrame, order: Order) -> DataFrame:
    """Sort globally and add ``slice_no`` and ``row_id``, which is consecutive within a slice but not across slices.

    The result is checkpointed because slice boundaries are sampled and must be the same for every consumer.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return reliable_checkpoint(
        ordered.withColumns(
            {
                SLICE_COLUMN: spark_partition_id(),
                ROW_ID_COLUMN: monotonically_increasing_id(),
            }
        )
    )


def with_positions(slices: DataFrame, *group: str) -> DataFrame:
    """Add a 1-based ``position`` per group to :func:`sort_into_slices` output whose sort key starts with ``group``."""
    sizes = slices.groupBy(*group, SLICE_COLUMN).agg(
        count("*").alias("size"), F.max(ROW_ID_COLUMN).alias("last_id")
    )
    last_position = F.sum("size").over(Window.partitionBy(*group).orderBy(SLICE_COLUMN))
    offsets = materialize(
        sizes.select(
            *group, SLICE_COLUMN, (last_position - col("last_id")).alias("shift")
        )
    )
    numbered = slices.join(offsets, [*group, SLICE_COLUMN]).withColumn(
        "position", col(ROW_ID_COLUMN) + col("shift")
    )
    return numbered.drop(SLICE_COLUMN, ROW_ID_COLUMN, "shift")


def with_running_sum(
    rows: DataFrame, group: Sequence[str], order: Order, value: str, name: str
) -> DataFrame:
    """Add the running sum of ``value`` within each group as column ``name``. Group keys must not be null."""
    partials = _with_partial_running_aggregates(rows, group, order, value, F.sum)
    return partials.select(
        *rows.columns, (col("in_slice") + zeroifnull("carried")).alias(name)
    )


def with_running_max(
    rows: DataFrame, group: Sequence[str], order: Order, value: str, name: str
) -> DataFrame:
    """Add the running maximum of ``value`` within each group as column ``name``. Group keys must not be null."""
    partials = _with_partial_running_aggregates(rows, group, order, value, F.max)
    return partials.select(*rows.columns, greatest("in_slice", "carried").alias(name))


def _with_partial_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    value: str,
    aggregate: Callable[[str], Column],
) -> DataFrame:
    """Add the group's running aggregate in this slice (``in_slice``) and its aggregate over earlier ones (``carried``)."""
    slices = materialize(
        rows.repartitionByRange(*group, *order).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )
    totals = slices.groupBy(SLICE_COLUMN, *group).agg(aggregate(value).alias(value))
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = totals.select(
        SLICE_COLUMN, *group, aggregate(value).over(preceding_window).alias("carried")
    )
    # Only a slice's first group can start in an earlier slice, so this broadcasts at most one row per slice.
    prefix_aggregates = broadcast(prefix_aggregates.filter(col("carried").isNotNull()))
    in_slice = aggregate(value).over(
        Window.partitionBy(SLICE_COLUMN, *group).orderBy(*order)
    )
    return slices.withColumn("in_slice", in_slice).join(
        prefix_aggregates, [SLICE_COLUMN, *group], "left"
    )
