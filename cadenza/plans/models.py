"""Learned views of the catalogue with Spark MLlib: clusters of audio
character, and a model predicting popularity from audio measures.

Both train on current data (one row per track id) and run distributed:
feature assembly and scaling are column transformers, k-means and the
regression are MLlib estimators whose passes are Spark jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.upsert import current_features, current_tracks
from cadenza.schemas import AUDIO_MEASURES
from cadenza.sources import tables


def _complete(df: DataFrame, cols) -> DataFrame:
    return df.where(F.greatest(*[F.col(c).isNull() | F.isnan(c) for c in cols]) == F.lit(False))


def audio_feature_clusters(feature_rows: DataFrame, k: int = 8, seed: int = 11) -> DataFrame:
    """k-means clusters of current tracks over the standardised audio measures.

    Output: id, cluster, distance (Euclidean, in standardised units, to the
    cluster centre), cluster_size. A single complete row is its own cluster.
    """
    current = _complete(current_features(feature_rows), AUDIO_MEASURES)
    if current.limit(2).count() < 2:
        return current.select("id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"), F.lit(1).cast("bigint").alias("cluster_size"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(AUDIO_MEASURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=40),
        ]
    )
    model = pipeline.fit(current)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(current).select("id", "cluster", vector_to_array("features").alias("v"))
    centre_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    chosen = F.get(centre_col, F.col("cluster"))
    dist = F.sqrt(
        F.aggregate(
            F.zip_with("v", chosen, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    with_dist = scored.select("id", F.col("cluster").cast("int"), dist.alias("distance"))
    sizes = with_dist.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    # One row per cluster centre.
    return with_dist.join(F.broadcast(sizes), "cluster").select("id", "cluster", "distance", "cluster_size")


PREDICTORS = (*AUDIO_MEASURES, "explicit_flag")


def popularity_training_rows(track_rows: DataFrame, feature_rows: DataFrame) -> DataFrame:
    """Current tracks with popularity, their nine measures and explicit flag (0/1)."""
    t = current_tracks(track_rows).where(F.col("track_popularity").isNotNull())
    f = current_features(feature_rows).select("id", *AUDIO_MEASURES)
    joined = t.join(f, "id").select(
        "id",
        F.col("track_popularity").cast("double").alias("popularity"),
        *AUDIO_MEASURES,
        F.when(F.col("explicit"), 1.0).otherwise(0.0).alias("explicit_flag"),
    )
    return _complete(joined, PREDICTORS)


def popularity_from_audio(track_rows: DataFrame, feature_rows: DataFrame, seed: int = 5) -> DataFrame:
    """Regularised linear regression predicting popularity, trained on a
    hashed 80% split of current tracks and scored on all of them (the other
    20% is held out to measure accuracy).

    Output: id, split ('train' or 'test'), popularity, predicted_popularity, which is
    NULL if no row is there to learn from.
    """
    rows = popularity_training_rows(track_rows, feature_rows).withColumn(
        "split", F.when(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(10)) < 8, "train").otherwise("test")
    )
    if rows.where(F.col("split") == "train").isEmpty():
        return rows.select("id", "split", "popularity", F.lit(None).cast("double").alias("predicted_popularity"))
    assembler = VectorAssembler(inputCols=list(PREDICTORS), outputCol="features")
    regression = LinearRegression(
        featuresCol="features", labelCol="popularity", predictionCol="predicted_popularity",
        regParam=0.1, elasticNetParam=0.5, standardization=True,
    )
    model = Pipeline(stages=[assembler, regression]).fit(rows.where(F.col("split") == "train"))
    return model.transform(rows).select("id", "split", "popularity", "predicted_popularity")


def audio_feature_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-means clusters of current tracks by audio character."""
    return audio_feature_clusters(tables.feature_rows(spark, base_dir))


def popularity_from_audio_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Popularity predicted from audio measures, with a held-out split."""
    return popularity_from_audio(tables.track_rows(spark, base_dir), tables.feature_rows(spark, base_dir))
