"""Bounce prediction from features available at the start of a visit."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, length, lit, replace

from visitmill.functions import visit
from visitmill.models.fitting import fit_until_converged
from visitmill.models.logistic import predicted_probability, ensure_both_labels
from visitmill.operators.pages import deepest_section
from visitmill.schema import START
from visitmill.sources.scratch import materialize

# Feature hashing keeps the model size fixed and avoids storing a vocabulary of training values.
HASH_BUCKETS = 1 << 12
# L2 regularization strength, in visits: a feature value needs several times this many to have an effect.
REGULARIZATION_VISITS = 10


def _feature_columns() -> dict[str, Column]:
    """Return the string input columns for the feature hasher, which skips nulls."""
    landing_page = visit.landing_page()
    slash_count = length(landing_page) - length(replace(landing_page, lit("/")))
    features = {
        **{name: col(field) for name, field in visit.DIMENSIONS.items()},
        "source": col("trafficSource.source"),
        "section": deepest_section(landing_page),
        "page_kind": concat_ws(" ", deepest_section(landing_page, 1), slash_count),
    }
    return {f"trait_{name}": value for name, value in features.items()}


def with_bounce_label(visits: DataFrame) -> DataFrame:
    """Add the ``bounced`` label and drop visits whose start time or label is null."""
    return visits.withColumn("bounced", visit.is_bounce()).dropna(
        subset=[START, "bounced"]
    )


def train(visits: DataFrame) -> PipelineModel:
    """Fit a logistic regression on device, country, source and landing page.

    Visits with identical features and label are aggregated into one weighted row.
    """
    features = _feature_columns()
    labelled = with_bounce_label(visits).withColumns(
        {**features, "label": col("bounced").cast("double")}
    )
    examples = ensure_both_labels(
        materialize(
            labelled.groupBy(*features, "label").agg(count("*").alias("weight"))
        )
    )
    (total_weight,) = examples.agg(F.sum("weight")).first()
    hasher = FeatureHasher(
        numFeatures=HASH_BUCKETS, inputCols=list(features), outputCol="features"
    )
    reg_param = REGULARIZATION_VISITS / total_weight
    regression = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False, tol=1e-4
    )
    return PipelineModel(
        [hasher, fit_until_converged(regression, hasher.transform(examples))]
    )


def score(model: PipelineModel, visits: DataFrame) -> DataFrame:
    """Add the bounce ``probability`` to each visit. Null and unseen feature values are supported."""
    return model.transform(visits.withColumns(_feature_columns())).select(
        *visits.columns, predicted_probability()
    )
