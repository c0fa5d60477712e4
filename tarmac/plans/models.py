"""Model-based jobs for imputing missing values, sizing batches and detecting anomalies."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.analysis.country_model import predict_countries
from tarmac.analysis.matching import match_without_id
from tarmac.analysis.suspicious import score_updates
from tarmac.analysis.upsert_model import forecast_upserts
from tarmac.sources.tables import Tables


def infer_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a country for each stored airport with usable coordinates, and log the accuracy."""
    return predict_countries(Tables(spark, data_dir).lookup()).predictions


def predict_upsert_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the typical upsert duration for each recorded size, and log the holdout error."""
    return forecast_upserts(Tables(spark, data_dir).timings()).predictions


def match_records_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each staged record without a parseable id to a stored airport, where possible."""
    tables = Tables(spark, data_dir)
    return match_without_id(tables.records(), tables.lookup())


def score_suspicious_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accepted messages against their airport's typical values, and name the likely error."""
    tables = Tables(spark, data_dir)
    return score_updates(tables.messages_to_parse(), tables.lookup())
