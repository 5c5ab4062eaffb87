"""Shared helpers for the logistic regression models."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from visitmill.session import create_local_df

_PROBABILITY_DIGITS = 6


def ensure_both_labels(examples: DataFrame) -> DataFrame:
    """Add one featureless example of each ``label`` with a small ``weight``.

    This allows a model to be fitted even when the training data is empty or contains only one class.
    """
    prior = create_local_df(
        examples.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "label double, weight double"
    )
    return examples.unionByName(prior, allowMissingColumns=True).fillna(0)


def predicted_probability() -> Column:
    """Return the positive-class ``probability``, clipped to lie strictly between 0 and 1.

    It is rounded to six decimal places because further digits vary with task completion order.
    """
    rounded = F.round(vector_to_array("probability")[1], _PROBABILITY_DIGITS)
    return greatest(
        least(rounded, lit(1 - 10**-_PROBABILITY_DIGITS)), lit(10**-_PROBABILITY_DIGITS)
    ).alias("probability")
