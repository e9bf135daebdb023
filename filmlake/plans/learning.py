"""Models over the film profile, trained and applied with Spark ML.

Held-out films are chosen by the CRC-32 of their id (divisible by 5), so the
split is stable across runs and independent of partitioning. Films are stored
before a model is fitted, as fitting and scoring read them several times.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import HashingTF, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.session import written

TOPIC_FEATURES = 1 << 16
"""Hash buckets of keywords for topics; the model keeps one weight a topic and bucket."""


def in_holdout(movie_id: str = "movie_id"):
    return (F.crc32(F.encode(F.col(movie_id), "UTF-8")) % 5) == 0


def _numeric_features(profile: DataFrame) -> DataFrame:
    return profile.select(
        "*",
        F.coalesce(F.col("year").cast("double"), F.lit(-1.0)).alias("f_year"),
        F.col("year").isNull().cast("double").alias("f_no_year"),
        F.coalesce(F.log1p("popularity"), F.lit(0.0)).alias("f_pop"),
        F.col("n_credits").cast("double").alias("f_credits"),
        F.try_divide(F.col("n_female"), F.col("n_credits")).alias("_fs"),
        (F.col("source") == "nested").cast("double").alias("f_nested"),
        F.coalesce(F.array_size("keywords"), F.lit(0)).cast("double").alias("f_keywords"),
    ).withColumn("f_female_share", F.coalesce("_fs", F.lit(0.0)))


def predict_rating(profile: DataFrame, reg: float = 0.05) -> DataFrame:
    """Regularised linear regression on year, popularity, source, genre and cast make-up.

    Ratings carry little signal beyond source and popularity, so a shrunk
    linear model generalises better than a flexible one.
    """
    data = _numeric_features(profile).withColumn("in_holdout", in_holdout())
    data = data.withColumn("f_pop_nested", F.col("f_pop") * F.col("f_nested")).withColumn(
        "f_year_c", F.when(F.col("f_no_year") == 0, (F.col("f_year") - 2000) / 50).otherwise(0.0)
    )
    data = written(data.drop("title", "keywords"), "rated_films")
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="genre", outputCol="genre_ix", handleInvalid="keep"),
            OneHotEncoder(inputCol="genre_ix", outputCol="genre_vec", handleInvalid="keep"),
            VectorAssembler(
                inputCols=["f_year_c", "f_no_year", "f_pop_nested", "f_nested", "f_female_share", "genre_vec"],
                outputCol="features",
            ),
            LinearRegression(labelCol="label", featuresCol="features", regParam=reg, elasticNetParam=0.0),
        ]
    )
    train = data.where(~F.col("in_holdout") & F.col("rating").isNotNull()).withColumn("label", F.col("rating").cast("double"))
    model = pipeline.fit(train)
    scored = model.transform(data)
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(10.0))
    return scored.select("movie_id", clipped.alias("predicted_rating"), "in_holdout")


def classify_genre_from_keywords(movies: DataFrame) -> DataFrame:
    """Logistic regression on keyword counts telling Drama from Romance."""
    films = movies.where(
        (F.col("source") == "nested")
        & F.col("genre").isin("Drama", "Romance")
        & (F.size(F.filter("keywords", lambda k: k.isNotNull())) >= 1)
    ).select(
        "movie_id",
        F.filter("keywords", lambda k: k.isNotNull()).alias("kw"),
        (F.col("genre") == "Drama").cast("double").alias("label"),
        in_holdout().alias("in_holdout"),
    )
    films = written(films, "labelled_films")
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="kw", outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", regParam=0.05, maxIter=100),
        ]
    )
    model = pipeline.fit(films.where(~F.col("in_holdout")))
    scored = model.transform(films)
    p_drama = vector_to_array("probability")[1]
    return scored.select(
        "movie_id",
        F.when(p_drama >= 0.5, "Drama").otherwise("Romance").alias("predicted_genre"),
        p_drama.alias("p_drama"),
        "in_holdout",
    )


def keyword_topics(movies: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Latent themes of keyword lists (LDA); each film's topic mixture and main topic.

    Every film trains the model in each iteration. Keywords are hashed, so no
    vocabulary is gathered and rare keywords count as well.
    """
    films = movies.where(F.col("movie_id").isNotNull()).select(
        "movie_id", F.filter("keywords", lambda x: x.isNotNull()).alias("kw")
    ).where(F.size("kw") >= 1)
    films = written(films, "keyword_films")
    vectors = HashingTF(inputCol="kw", outputCol="features", numFeatures=TOPIC_FEATURES).transform(films)
    model = LDA(k=k, maxIter=20, seed=seed, subsamplingRate=1.0, featuresCol="features").fit(vectors)
    mix = vector_to_array("topicDistribution")
    return model.transform(vectors).select(
        "movie_id",
        mix.alias("topic_mixture"),
        F.array_position(mix, F.array_max(mix)).cast("int").alias("main_topic"),
    )


def film_clusters(profile: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """K-means groups of films by rating, popularity, year and cast make-up; an unknown year counts as the mean one."""
    profile = written(profile.drop("title"), "clustered_films")
    mean_year = F.coalesce(profile.select(F.avg("year")).scalar(), F.lit(0.0))
    data = _numeric_features(profile).withColumns({
        "f_rating": F.coalesce(F.col("rating").cast("double"), F.lit(0.0)),
        "f_year": F.coalesce(F.col("year").cast("double"), mean_year),
        "f_credits": F.log1p("n_credits"),
    })
    pipeline = Pipeline(
        stages=[
            VectorAssembler(
                inputCols=["f_rating", "f_pop", "f_year", "f_no_year", "f_credits", "f_female_share"], outputCol="raw"
            ),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    scored = pipeline.fit(data).transform(data)
    return scored.select("movie_id", "genre", "year", "rating", "popularity", "n_credits", F.col("cluster").cast("int"))
