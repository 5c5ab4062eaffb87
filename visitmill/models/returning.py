"""Prediction of whether known visitors will return."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, exp, lit, log1p, when

from visitmill.functions import visit
from visitmill.functions.clock import DAY, local_midnight
from visitmill.models.fitting import fit_until_converged
from visitmill.models.logistic import predicted_probability, ensure_both_labels
from visitmill.schema import START, VISITOR_ID
from visitmill.sources.scratch import materialize

HORIZON = timedelta(days=28)

_FEATURES = ["frequency", "recency", "tenure", "momentum"]


def visitor_features_as_of(visits: DataFrame, cutoff: date) -> DataFrame:
    """Compute each known visitor's features as of ``cutoff`` and whether they ``returned`` within the horizon."""
    is_past = visit.starts_before(cutoff)
    age_days = when(is_past, (local_midnight(cutoff) - col(START)) / DAY)
    return (
        visits.filter(
            visit.has_visitor_and_sortable_start()
            & visit.starts_before(cutoff + HORIZON)
        )
        .groupBy(VISITOR_ID)
        .agg(
            count_if(is_past).alias("past_visits"),
            bool_or(~is_past).alias("returned"),
            log1p(count_if(is_past)).alias("frequency"),
            log1p(F.min(age_days)).alias("recency"),
            log1p(F.max(age_days)).alias("tenure"),
            log1p(F.sum(exp(-age_days / HORIZON.days))).alias("momentum"),
        )
        .filter(col("past_visits") > 0)
    )


def predict_returns(visits: DataFrame, cutoff: date) -> DataFrame:
    """Predict the ``probability`` that each visitor known at ``cutoff`` returns within the horizon.

    The result includes the actual outcome. The model is trained on a snapshot from one horizon earlier, so all
    training labels are observed before the cutoff.
    """
    snapshot = visitor_features_as_of(visits, cutoff - HORIZON).withColumn(
        "label", col("returned").cast("double")
    )
    examples = ensure_both_labels(
        materialize(snapshot.select(*_FEATURES, "label", lit(1.0).alias("weight")))
    )
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    model = fit_until_converged(
        LogisticRegression(weightCol="weight", regParam=0.002),
        assembler.transform(examples),
    )
    scored = model.transform(
        assembler.transform(visitor_features_as_of(visits, cutoff))
    )
    return scored.select(VISITOR_ID, "past_visits", "returned", predicted_probability())
