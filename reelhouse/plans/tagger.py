"""Genre tagging from title and overview text with multinomial naive Bayes.

Each movie row is a document (title and overview); each (row, genre) pair
of a training movie is a labelled example.  Naive Bayes' sufficient
statistics are sums of term counts, so training on rows is the same as
training on each movie's concatenated text, and a movie's log-likelihood is
the sum of its rows' log-likelihoods with the class prior counted once.  No
movie's text is ever gathered into one value.

Movies whose integer key is a multiple of five are held out of training so
that the tagger's accuracy can be measured on them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.normalize import build_all
from reelhouse.plans.analytics import movie_facts
from reelhouse.scratch import cut_lineage
from reelhouse.tables import read_raw_export

HOLDOUT_MODULUS = 5


def movie_documents(movies: DataFrame) -> DataFrame:
    """``(movie_tmdb_id, text, has_overview)`` per movie row with a whole-number key."""
    return movie_facts(movies).select(
        "movie_tmdb_id", F.concat_ws(" ", "title", "overview").alias("text"),
        F.col("overview").isNotNull().alias("has_overview"))


def is_held_out(key: str = "movie_tmdb_id"):
    return F.pmod(F.col(key), F.lit(HOLDOUT_MODULUS)) == 0


def train_tagger(documents: DataFrame, genres: DataFrame, num_features: int = 1 << 18, smoothing: float = 0.1):
    """Fit tokenizer, TF-IDF and naive Bayes on the training movies' (row, genre) pairs."""
    labels = genres.select("movie_tmdb_id", F.col("genre_id").cast("string").alias("genre")).distinct()
    train = documents.where(~is_held_out()).join(labels, "movie_tmdb_id")
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="genre", outputCol="label", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="terms"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(smoothing=smoothing, modelType="multinomial"),
    ])
    return pipeline.fit(train)


def tag_movies(model, documents: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most probable genres of each movie with an overview, with posterior scores."""
    indexer, nb = model.stages[0], model.stages[-1]
    classes = [int(g) for g in indexer.labels]
    prior = F.array(*[F.lit(float(p)) for p in nb.pi.toArray()])
    scored = model.transform(documents.withColumn("genre", F.lit(indexer.labels[0])))
    raw = scored.select("movie_tmdb_id", "has_overview", vector_to_array("rawPrediction").alias("raw"))
    # Per row: log-likelihood without the prior; per movie: their sum plus the prior once.
    per_class = raw.select("movie_tmdb_id", "has_overview", F.posexplode(
        F.zip_with("raw", prior, lambda r, p: r - p)).alias("c", "loglik"))
    summed = per_class.groupBy("movie_tmdb_id", "c").agg(
        F.sum("loglik").alias("loglik"), F.max(F.col("has_overview").cast("int")).alias("has_overview"))
    summed = summed.where(F.col("has_overview") == 1).withColumn(
        "logpost", F.col("loglik") + F.element_at(prior, F.col("c") + 1))
    by_movie = Window.partitionBy("movie_tmdb_id")
    post = summed.withColumn("p", F.exp(F.col("logpost") - F.max("logpost").over(by_movie)))
    post = post.withColumn("score", F.col("p") / F.sum("p").over(by_movie))
    genre_of = F.element_at(F.array(*[F.lit(g) for g in classes]), F.col("c") + 1)
    ranked = post.withColumn("genre_id", genre_of).withColumn(
        "rank", F.row_number().over(by_movie.orderBy(F.desc("score"), F.asc("genre_id"))))
    return ranked.where(F.col("rank") <= k).select(
        F.col("movie_tmdb_id").cast("int"), F.col("rank").cast("int"), F.col("genre_id").cast("int"),
        F.col("score").cast("double"))


def genre_tagger(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Train on the non-held-out movies and tag every movie with an overview."""
    documents = movie_documents(movies)
    return tag_movies(train_tagger(documents, genres), documents)


def holdout_accuracy(tags: DataFrame, genres: DataFrame) -> float:
    """Share of held-out movies with genres whose first tag is one of their genres."""
    truth = genres.select("movie_tmdb_id", "genre_id").distinct().withColumn("hit", F.lit(1))
    first = tags.where((F.col("rank") == 1) & is_held_out()).join(
        genres.select("movie_tmdb_id").distinct(), "movie_tmdb_id")
    marked = first.join(truth, ["movie_tmdb_id", "genre_id"], "left")
    row = marked.agg(F.avg(F.coalesce("hit", F.lit(0)).cast("double")).alias("acc")).first()
    return row["acc"] or 0.0


def tagger_quality(tags: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre, on held-out movies with genres: first-tag precision and recall.

    ``n_tagged`` movies got the genre as first tag, ``n_correct`` of them carry
    it, ``n_actual`` held-out movies carry it; precision is correct/tagged and
    recall is correct/actual (null when the denominator is zero).
    """
    truth = genres.select("movie_tmdb_id", "genre_id").distinct().where(is_held_out())
    labelled = truth.select("movie_tmdb_id").distinct()
    first = tags.where(F.col("rank") == 1).join(labelled, "movie_tmdb_id").select("movie_tmdb_id", "genre_id")
    hits = first.join(truth, ["movie_tmdb_id", "genre_id"])
    tagged = first.groupBy("genre_id").agg(F.count(F.lit(1)).alias("n_tagged"))
    correct = hits.groupBy("genre_id").agg(F.count(F.lit(1)).alias("n_correct"))
    actual = truth.groupBy("genre_id").agg(F.count(F.lit(1)).alias("n_actual"))
    out = actual.join(tagged, "genre_id", "full").join(correct, "genre_id", "left")
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("n_tagged", "n_correct", "n_actual")}
    return out.select(
        "genre_id", n["n_tagged"].alias("n_tagged"), n["n_correct"].alias("n_correct"),
        n["n_actual"].alias("n_actual"),
        F.when(n["n_tagged"] > 0, n["n_correct"] / n["n_tagged"]).alias("precision"),
        F.when(n["n_actual"] > 0, n["n_correct"] / n["n_actual"]).alias("recall"))


def genre_tagger_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = build_all(read_raw_export(spark, base_dir))
    tags = cut_lineage(genre_tagger(tables["movies"], tables["movie_genres"]))
    return tagger_quality(tags, tables["movie_genres"])


def genre_tagger_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = build_all(read_raw_export(spark, base_dir))
    return genre_tagger(tables["movies"], tables["movie_genres"])
