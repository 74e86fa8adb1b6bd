"""Evaluation and feature-selection jobs over the churn feature table.

Score-metric jobs evaluate ``frustration_score`` against ``churn_flag``: a
hand-built risk score whose quality as a churn predictor is worth tracking,
and which makes every metric checkable without a fitted model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import metrics, selection, splits
from churnwise.operators.features import feature_rows
from churnwise.plans.features import feature_table
from churnwise.sources.schemas import FEATURES


def _scored(spark: SparkSession, data_dir: str, score: str = "frustration_score") -> DataFrame:
    return feature_table(spark, data_dir).select(
        F.col(score).alias("score"), F.col("churn_flag").alias("label"))


def score_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the frustration score at every distinct value."""
    return metrics.pr_curve(_scored(spark, data_dir))


def score_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frustration-score threshold with the best F1 (lowest wins ties)."""
    return metrics.best_threshold(metrics.pr_curve(_scored(spark, data_dir)))


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the frustration score against churn."""
    return metrics.roc_auc(_scored(spark, data_dir))


def approx_score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the frustration score from binned scores."""
    return metrics.approx_roc_auc(_scored(spark, data_dir))


def score_classification_metrics(spark: SparkSession, data_dir: str,
                                 threshold: float = 0.5) -> DataFrame:
    """Confusion counts and rounded metrics of the frustration score at a threshold."""
    return metrics.classification_metrics(_scored(spark, data_dir), threshold)


def feature_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample variance and label correlation of every feature."""
    return selection.column_statistics(feature_table(spark, data_dir), FEATURES)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of features."""
    return selection.correlation_matrix(feature_table(spark, data_dir), FEATURES)


def variance_filter(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Features whose sample variance falls below the threshold are marked dropped."""
    return selection.variance_filter(feature_table(spark, data_dir), FEATURES, threshold) \
        .select("feature", "variance", "kept")


def variance_kept(table: DataFrame, threshold: float = 0.01) -> list[str]:
    """Names kept by the variance filter, in column order (at most 68 values)."""
    rows = selection.variance_filter(table, FEATURES, threshold).where("kept") \
        .orderBy("ordinal").select("feature").collect()
    return [r[0] for r in rows]


def selected_features(table: DataFrame, variance_threshold: float = 0.01,
                      correlation_threshold: float = 0.90) -> list[str]:
    """Variance filter, then correlation filter, on ``table``; names in column order."""
    kept = variance_kept(table, variance_threshold)
    rows = selection.correlation_filter(table, kept, threshold=correlation_threshold) \
        .where("kept").orderBy("ordinal").select("feature").collect()
    return [r[0] for r in rows]


def correlation_filter(spark: SparkSession, data_dir: str, threshold: float = 0.90) -> DataFrame:
    """Among variance-kept features, drop one of each highly correlated pair."""
    table = feature_table(spark, data_dir)
    kept = variance_kept(table)
    return selection.correlation_filter(table, kept, threshold=threshold) \
        .select("feature", "kept")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and balancing weights of the churn label."""
    return selection.class_weights(feature_table(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature z-scored with the table's mean and population deviation."""
    scaled = selection.standardize(feature_table(spark, data_dir), FEATURES)
    return feature_rows(scaled).select("account_id", "churn_flag", "feature", "value")


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Seeded 80/20 train/test assignment of accounts, stratified by churn."""
    table = feature_table(spark, data_dir).select("account_id", "churn_flag")
    return splits.stratified_split(table, test_share=test_share, seed=seed)


def stratified_folds(spark: SparkSession, data_dir: str, folds: int = 5,
                     seed: int = 42) -> DataFrame:
    """Five stratified cross-validation folds of the training accounts."""
    split = stratified_split(spark, data_dir, seed=seed)
    train = split.where(F.col("split") == "train").select("account_id", "churn_flag")
    return splits.stratified_folds(train, folds=folds, seed=seed)
