"""Loads into the lake and the warehouse, and the transform pipeline that
builds the staging views and the stored marts from warehouse tables."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.clean import clean
from cadenza.operators.staging import STAGING
from cadenza.plans import analytics, marts
from cadenza.schemas import CLUSTER_IDS, CLUSTER_KEYS, RAW_TABLES
from cadenza.session import new_run_dir
from cadenza.sources import lake, tables, warehouse

# The instant that splits the 2023 extracts in two (UTC, whatever the session zone).
MID_2023 = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)

WAREHOUSE_TABLES = {"albums": "albums", "artists": "artists", "tracks": "tracks", "features": "features"}


def load_entity(df: DataFrame, db: str, entity: str) -> DataFrame:
    """Drop and recreate the warehouse table of an entity, clustered by its keys and then its ids."""
    return warehouse.load_table(df, db, WAREHOUSE_TABLES[entity], CLUSTER_KEYS[entity], CLUSTER_IDS[entity])


def _load_job(entity: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        db = warehouse.run_database(spark, f"load_{entity}")
        return load_entity(tables.read_raw(spark, base_dir, entity), db, entity)

    job.__name__ = f"load_{entity}_job"
    job.__doc__ = f"Drop and recreate the warehouse {entity} table from the raw {RAW_TABLES[entity]}."
    return job


load_tracks_clustered_job = _load_job("tracks")
load_albums_clustered_job = _load_job("albums")
load_artists_clustered_job = _load_job("artists")
load_features_job = _load_job("features")


def parquet_dataset_write_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the track rows twice to a new, unpartitioned Parquet folder."""
    folder = f"{new_run_dir(spark, 'append')}/tracks"
    rows = tables.track_rows(spark, base_dir)
    lake.write_dataset(rows, folder)
    lake.write_dataset(rows, folder)
    return spark.read.parquet(folder)


def lake_replace_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh a lake folder that held older rows with the track rows, twice."""
    folder = f"{new_run_dir(spark, 'replace')}/tracks"
    rows = tables.track_rows(spark, base_dir)
    lake.replace_dataset(rows.where(F.col("extracted_at") < F.lit(MID_2023)), folder)
    lake.replace_dataset(rows, folder)
    lake.replace_dataset(rows, folder)
    return lake.read_dataset(spark, folder)


def external_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register a lake folder as an external table in its own database, then
    replace its files and query the table by name."""
    run = new_run_dir(spark, "external")
    db = f"lake_{run.rsplit('-', 1)[-1]}"
    warehouse.ensure_database(spark, db, f"{run}/catalog")
    folder = f"{run}/tracks"
    rows = tables.track_rows(spark, base_dir)
    early = rows.where(F.col("extracted_at") < F.lit(MID_2023))
    lake.replace_dataset(early, folder)
    lake.register_external(spark, f"{db}.tracks", folder)
    lake.replace_dataset(rows, folder)
    lake.register_external(spark, f"{db}.tracks", folder)
    return spark.table(f"{db}.tracks")


# ---------------------------------------------------------------- stored marts


def fact_tracks_stored_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the fact over the raw tables and store it, fully rebuilt."""
    db = warehouse.run_database(spark, "fact_tracks")
    return warehouse.as_table(marts.fact_tracks_job(spark, base_dir), db, "facts_tracks")


def current_fact_tracks_stored_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the fact over current data and store it, fully rebuilt."""
    db = warehouse.run_database(spark, "current_fact")
    return warehouse.as_table(marts.current_fact_tracks_job(spark, base_dir), db, "facts_tracks_current")


def dim_track_popularity_stored_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the popularity dimension; returned in its order."""
    db = warehouse.run_database(spark, "dim_popularity")
    stored = warehouse.as_table(marts.dim_track_popularity_job(spark, base_dir), db, "dim_track_popularity")
    return stored.orderBy(F.asc_nulls_first("popularity"), F.asc_nulls_first("track_name"))


# ---------------------------------------------------------------- transform pipeline


MODELS = ("stg_albums", "stg_artists", "stg_tracks", "stg_features", "fact_tracks", "dim_track_popularity")


def transform(spark: SparkSession, db: str) -> dict[str, DataFrame]:
    """Warehouse tables -> four staging views -> stored fact and dimension.

    The catalog keeps the views; the two marts are written as fully rebuilt
    tables in the same database.
    """
    views = {view: spark.table(f"{db}.{view}") for view in publish_staging_views(spark, db)}
    fact = marts.fact_tracks(views["stg_tracks"], views["stg_features"], views["stg_albums"], views["stg_artists"])
    dim = marts.dim_track_popularity(views["stg_tracks"], views["stg_albums"])
    # The two marts are independent; build them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        fact_table = pool.submit(warehouse.as_table, fact, db, "facts_tracks")
        dim_table = pool.submit(warehouse.as_table, dim, db, "dim_track_popularity")
        return {**views, "fact_tracks": fact_table.result(), "dim_track_popularity": dim_table.result()}


def model_row_counts(models: dict[str, DataFrame]) -> DataFrame:
    """One row per model with its row count, computed by Spark in one job."""
    parts = [df.select(F.lit(name).alias("model")) for name, df in models.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("model").agg(F.count(F.lit(1)).alias("n_rows"))


def load_raw_tables(spark: SparkSession, base_dir: str, db: str) -> None:
    """Load the four raw tables, cleaned as the ingest would, as warehouse tables."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        loads = [pool.submit(load_entity, clean(entity, tables.read_raw(spark, base_dir, entity)), db, entity) for entity in RAW_TABLES]
        for done in loads:
            done.result()


def transform_warehouse_models_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the raw tables as warehouse tables, then run the transform; report rows per model."""
    db = warehouse.run_database(spark, "transform")
    load_raw_tables(spark, base_dir, db)
    return model_row_counts(transform(spark, db))


def publish_staging_views(spark: SparkSession, db: str) -> list[str]:
    """Publish the staging models over the warehouse tables of ``db`` as views that every session can read.

    A view names its table, so it shows whatever was last loaded. Returns the views' names.
    """
    for table, columns in STAGING.items():
        warehouse.publish_view(spark, db, f"stg_{table}", table, columns)
    return [f"stg_{table}" for table in STAGING]


def publish_staging_views_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the staging views over the raw tables, then describe them as another session sees them."""
    db = warehouse.run_database(spark, "staging")
    load_raw_tables(spark, base_dir, db)
    views, reader = publish_staging_views(spark, db), spark.newSession()
    seen = [
        reader.table(f"{db}.{view}").agg(F.count("*").alias("n_rows"), F.countDistinct("id").alias("n_ids")).select(
            F.lit(view).alias("view_name"), F.lit(len(reader.table(f"{db}.{view}").columns)).alias("n_columns"), "n_rows", "n_ids"
        )
        for view in views
    ]
    return reduce(DataFrame.unionByName, seen)


# ---------------------------------------------------------------- dashboard


def refresh_dashboard_tables(fact: DataFrame, feature_rows: DataFrame, db: str) -> dict[str, DataFrame]:
    """Store the fact, and from it and the same feature rows one table for each chart of the dashboard."""
    stored = warehouse.as_table(fact, db, "facts_tracks")
    answers = {
        "album_types_by_artist": analytics.album_types_by_artist(stored),
        "tracks_per_year": analytics.tracks_per_year(stored),
        "top_albums_by_tracks": analytics.top_albums_by_tracks(stored),
        "top_artists_by_tracks": analytics.top_artists_by_tracks(stored),
        "audio_feature_profile": analytics.audio_feature_profile(feature_rows),
        "audio_key_distribution": analytics.audio_key_distribution(feature_rows),
    }
    with ThreadPoolExecutor(max_workers=3) as pool:
        return dict(zip(answers, pool.map(lambda name: warehouse.as_table(answers[name], db, name), answers)))


def refresh_dashboard_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the dashboard's tables from the raw tables and report their rows."""
    db = warehouse.run_database(spark, "dashboard")
    charts = refresh_dashboard_tables(marts.fact_tracks_job(spark, base_dir), tables.feature_rows(spark, base_dir), db)
    counts = [df.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in charts.items()]
    return reduce(DataFrame.unionByName, counts)
