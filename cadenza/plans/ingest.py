"""Ingest: a CSV landing folder into cleaned lake data sets, external tables
and four warehouse tables (three of them clustered).

Per entity: route files by name, parse each by its own header, clean, fully
refresh the entity's lake data set, re-point its external table, then drop
and recreate its warehouse table. An entity without files keeps its old data;
a rerun over the same files leaves every table with the same content.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.clean import clean
from cadenza.plans.loads import load_entity
from cadenza.schemas import ENTITIES
from cadenza.sources import csv, lake, tables, warehouse


def parse_entity(spark: SparkSession, folder: str, entity: str, paths: list[str]) -> DataFrame:
    """Typed, cleaned rows of an entity's files; the file name and its
    modification time become the lineage columns source_file and extracted_at."""
    rows = csv.read_entity(spark, folder, entity, paths)
    with_lineage = rows.withColumnRenamed("path", "source_file").withColumnRenamed(
        "file_modified_at", "extracted_at"
    )
    ordered = [c for c in with_lineage.columns if c not in ("source_file", "extracted_at")]
    return clean(entity, with_lineage.select(*ordered, "source_file", "extracted_at"))


def load_one(spark: SparkSession, landing: str, lake_root: str, ext_db: str, wh_db: str, entity: str,
             paths: list[str]) -> DataFrame:
    """Parse, clean, refresh the lake, re-point the external table and load
    the warehouse table of one entity; returns its report row (lazy)."""
    data = parse_entity(spark, landing, entity, paths)
    path = f"{lake_root.rstrip('/')}/{entity}"
    lake.replace_dataset(data, path)
    external = lake.register_external(spark, f"{ext_db}.{entity}", path)
    load_entity(external, wh_db, entity)
    return external.agg(F.count(F.lit(1)).alias("rows_loaded")).select(
        F.lit(entity).alias("entity"), F.lit(len(paths)).cast("bigint").alias("files_loaded"), "rows_loaded"
    )


def ingest(
    spark: SparkSession, landing: str, lake_root: str, ext_db: str, wh_db: str, threads: int = 4
) -> DataFrame:
    """Load the landing folder; returns (entity, files_loaded, rows_loaded).

    Entities are independent, so their loads are submitted from ``threads``
    driver threads and Spark runs their jobs side by side.
    """
    routed = csv.routed_paths(spark, landing)
    pending = [(e, routed[e]) for e in ENTITIES if routed.get(e)]
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        futures = [pool.submit(load_one, spark, landing, lake_root, ext_db, wh_db, e, p) for e, p in pending]
        reports = [f.result() for f in futures]
    if not reports:
        return spark.createDataFrame([], "entity string, files_loaded bigint, rows_loaded bigint")
    return reduce(DataFrame.unionByName, reports)


def ingest_run(spark: SparkSession, landing: str, run_folder: str) -> DataFrame:
    """Ingest into fresh lake, external and warehouse locations under ``run_folder``."""
    suffix = run_folder.rstrip("/").rsplit("-", 1)[-1]
    ext_db, wh_db = f"ext_{suffix}", f"wh_{suffix}"
    warehouse.ensure_database(spark, ext_db, f"{run_folder}/external")
    warehouse.ensure_database(spark, wh_db, f"{run_folder}/warehouse")
    return ingest(spark, landing, f"{run_folder}/lake", ext_db, wh_db)


def route_landing_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity of every file listed in the landing_files table, by name only."""
    return csv.route_files(tables.landing_files(spark, base_dir).select("path"))


def landing_schema_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header differences of every routed file in the landing_files table."""
    files = tables.landing_files(spark, base_dir).select("path", csv.route("path").alias("entity"), "body")
    routed = files.where(F.col("entity").isNotNull())
    return csv.schema_drift(routed.select("path", "entity", csv.header_names(F.col("body")).alias("header")))
