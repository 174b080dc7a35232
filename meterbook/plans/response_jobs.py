"""Jobs over captured responses of suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.operators import responses as R
from meterbook.plans.common import new_table, tables


def extract_usage(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every captured response."""
    return R.extract_usage(R.captured_events(tables(spark, root).response_captures))


def assemble_responses(spark: SparkSession, root: str) -> DataFrame:
    """Text, reasoning and tool calls of every streamed response."""
    return R.assemble_responses(R.captured_events(tables(spark, root).response_captures.where("streamed")))


def count_images(spark: SparkSession, root: str) -> DataFrame:
    """Billable images of every captured response."""
    return R.count_images(R.captured_events(tables(spark, root).response_captures))


def meter_responses(spark: SparkSession, root: str) -> DataFrame:
    """Writes a priced row for each response, those that can't be billed apart by their outcome, and sums up each customer's days."""
    t = tables(spark, root)
    path = new_table(spark, "metered-responses")
    rows = R.meter_responses(t.response_captures, t.model_prices, t.api_keys, t.plan_groups)
    rows.write.partitionBy("outcome").parquet(path)
    return R.daily_charges(spark.read.schema(rows.schema).parquet(path).withColumn("outcome", F.col("outcome").cast("string")))
