"""Repair the serving table with the late-arriving visits that the streaming count dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from visitmill.functions.clock import MINUTE, to_ntz_timestamp, floor_to
from visitmill.operators.groups import repartition_if_few_splits
from visitmill.operators.parsing import parse_visit_keys
from visitmill.schema import START
from visitmill.sources.scratch import materialize
from visitmill.sources.serving import ServingTable


def repair_minute_counts(messages: DataFrame, table: ServingTable) -> DataFrame:
    """Recount all retained visit messages, including late ones, and upsert the counts that changed.

    Returns one row per minute with its ``old_num``, its current ``num``, and the ``action`` taken: ``inserted``,
    ``updated``, ``confirmed``, or ``kept`` if there are no messages for that minute.
    """
    visits = parse_visit_keys(
        repartition_if_few_splits(messages.select("value")), "value"
    ).filter("valid")
    new_counts = visits.groupBy(
        to_ntz_timestamp(floor_to(START, MINUTE)).alias("begin")
    ).count()
    old_counts = table.read().select(
        "begin", col("num").alias("old_num"), lit(True).alias("was_stored")
    )
    action = (
        when(col("count").isNull(), "kept")
        .when(col("was_stored").isNull(), "inserted")
        .when(col("count") == col("old_num"), "confirmed")
        .otherwise("updated")
    )
    columns = [
        "begin",
        "old_num",
        coalesce("count", "old_num").alias("num"),
        action.alias("action"),
    ]
    reconciled = materialize(
        new_counts.join(old_counts, "begin", "full").select(*columns)
    )
    table.correct(reconciled.filter(col("action").isin("inserted", "updated")))
    return reconciled
