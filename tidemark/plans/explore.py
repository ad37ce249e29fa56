"""Exploration jobs over the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import explore as ex
from tidemark.operators.dataset import chrono_split
from tidemark.operators.indicators import FEATURE_COLUMNS, REAL_FEATURES
from tidemark.plans.features import load_features
from tidemark.session import cut_lineage


def indicator_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, how often each indicator flag fires in the first half, ranked."""
    return ex.indicator_rates(load_features(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histograms of the real features per symbol."""
    return ex.feature_histograms(load_features(spark, data_dir), REAL_FEATURES, bins)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of real features per symbol."""
    return ex.correlation_matrix(load_features(spark, data_dir))


def correlated_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Strongly correlated partners of each real feature, as labelled text."""
    return ex.correlated_pairs(correlation_matrix(spark, data_dir), threshold)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, missing, distinct, range, moments and quartiles per symbol and column."""
    cols = [c for c in FEATURE_COLUMNS if c not in ("symbol", "date")]
    return ex.feature_profile(load_features(spark, data_dir), cols)


def feature_series(spark: SparkSession, data_dir: str, cuts=(0.5, 0.75)) -> DataFrame:
    """Long series of the real features with an exploratory role."""
    return ex.feature_series(load_features(spark, data_dir), REAL_FEATURES, cuts)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each real feature has moved in val and test from what models see in training."""
    return ex.feature_drift(chrono_split(load_features(spark, data_dir)))


def pooled_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of real features over all symbols together."""
    return ex.pooled_correlation(cut_lineage(load_features(spark, data_dir).select(*REAL_FEATURES)))
