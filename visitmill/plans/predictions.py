"""Queries that train models on the loaded visits before a cutoff date and predict the period after it."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from visitmill.functions import visit
from visitmill.models import (
    bounce,
    forecast,
    next_page,
    recommendations,
    returning,
    segments,
)
from visitmill.plans.dates import FORECAST_WEEK, MODEL_CUTOFF
from visitmill.schema import START, VISITOR_ID
from visitmill.sources.dataset import read_visits
from visitmill.sources.scratch import new_scratch_folder


def bounce_model(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Train, save and reload the bounce model, then score visits on or after the cutoff."""
    visits = read_visits(spark, data_dir)
    model_path = str(new_scratch_folder(spark, "bounce_model"))
    bounce.train(visits.filter(visit.starts_before(cutoff))).save(model_path)
    holdout_visits = bounce.with_bounce_label(
        visits.filter(~visit.starts_before(cutoff))
    )
    return bounce.score(PipelineModel.load(model_path), holdout_visits).select(
        VISITOR_ID, START, "bounced", "probability"
    )


def return_model(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict each known visitor's probability of returning within four weeks of the cutoff."""
    return returning.predict_returns(read_visits(spark, data_dir), cutoff)


def hourly_visit_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_WEEK
) -> DataFrame:
    """Forecast one week of hourly visits per country using data before ``first_day``."""
    return forecast.forecast_week(read_visits(spark, data_dir), first_day)


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all visitors into five segments by visit frequency, depth and duration."""
    return segments.visitor_segments(read_visits(spark, data_dir))


def page_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Use collaborative filtering to recommend five pages each visitor had not viewed before the cutoff."""
    return recommendations.recommend_pages(
        read_visits(spark, data_dir).filter(visit.starts_before(cutoff))
    )


def next_page_model(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict the top three next pages for each page and evaluate accuracy on visits on or after the cutoff."""
    return next_page.evaluate(read_visits(spark, data_dir), cutoff)
