"""SQL functions that any query of a session can call by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.sql import key_label
from cadenza.sources import tables


def register_key_label(spark: SparkSession, name: str = "key_label") -> None:
    """Register the SQL function ``name``: the musical key label of a number or text, never NULL."""
    number = "round(try_cast(trim(pitch) AS DECIMAL(38, 18)))"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(pitch STRING) RETURNS STRING RETURN {key_label(number)}"
    )


def key_label_sql_function_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label of every spelling of a key among the feature rows, by the SQL function."""
    register_key_label(spark)
    counts = tables.feature_rows(spark, base_dir).groupBy("key").agg(F.count("*").alias("n_rows"))
    return counts.select("key", F.expr("key_label(key)").alias("key_description"), "n_rows")
