"""Readers for the project's tables, by name, from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import read_table


def candle_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candle_snapshots")


def price_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_responses")


def index_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_responses")


def coin_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coin_responses")


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_points")


def model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_files")
