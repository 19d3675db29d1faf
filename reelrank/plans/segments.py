"""Demographic jobs: encoders, features, cohorts, segments and cold-start lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.genres import split_genres
from reelrank.operators import ranking, recommend, segments
from reelrank.sources.ingest import validate_viewers
from reelrank.sources.tables import read_table
from reelrank.sources.workspace import fresh_dir, materialise


def gender_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gender values of valid viewers numbered by frequency."""
    return segments.gender_index(validate_viewers(read_table(spark, source_dir, "viewers")).valid)


def viewer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 22-wide feature array of each valid viewer."""
    return segments.viewer_features(read_table(spark, source_dir, "viewers"))


def cohort_item_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating per (gender, age) cohort and movie."""
    return segments.cohort_item_means(
        read_table(spark, source_dir, "ratings"),
        read_table(spark, source_dir, "viewers"),
        read_table(spark, source_dir, "movies"),
    )


def cohort_top_movies(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Each (gender, age) cohort's best-rated movies."""
    return segments.cohort_top_movies(
        read_table(spark, source_dir, "ratings"),
        read_table(spark, source_dir, "viewers"),
        read_table(spark, source_dir, "movies"),
        n,
    )


def genre_popularity_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Liked ratings per cohort and genre."""
    return segments.genre_popularity_by_cohort(
        read_table(spark, source_dir, "ratings"),
        read_table(spark, source_dir, "viewers"),
        read_table(spark, source_dir, "movies"),
    )


def assign_viewer_clusters(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Nearest of ``k`` stand-in centroids for every valid viewer."""
    return segments.assign_viewer_clusters(read_table(spark, source_dir, "viewers"), k)


def diversify_cohort_picks(
    spark: SparkSession, source_dir: str, n: int = 5, weight: float = 0.3
) -> DataFrame:
    """Each (gender, age) cohort's top 2n movies, re-ranked greedily for genre diversity."""
    movies = read_table(spark, source_dir, "movies")
    means = segments.cohort_item_means(
        read_table(spark, source_dir, "ratings"), read_table(spark, source_dir, "viewers"), movies
    )
    shortlist = segments.top_movies_per_cohort(means, ["gender", "age"], 2 * n).join(
        movies.select("movie_id", split_genres(F.col("genres")).alias("genres")), "movie_id"
    )
    per_cohort = shortlist.groupBy("gender", "age").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "movie_id", "avg_rating", "genres"))),
            lambda s: s.dropFields("rank"),
        ).alias("candidates")
    )
    picked = per_cohort.select(
        "gender",
        "age",
        F.posexplode(
            ranking.diversify(F.col("candidates"), n, weight, score_field="avg_rating", genres_field="genres")
        ).alias("pos", "p"),
    )
    return picked.select(
        "gender",
        "age",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("p.movie_id").alias("movie_id"),
        F.col("p.avg_rating").alias("avg_rating"),
    )


def _cold_start(spark: SparkSession, source_dir: str, centroids_of, n: int, k: int) -> DataFrame:
    viewers = validate_viewers(read_table(spark, source_dir, "viewers")).valid
    # The fitted encoder and the centroids are tiny and used twice (viewers and
    # sign-ups): write them once rather than recompute them in both branches.
    genders = materialise(segments.gender_index(viewers), "gender-index")
    features = segments.encode_viewers(viewers, genders)
    centroids = centroids_of(features)
    members = segments.nearest_centroid(features, centroids).select("user_id", "cohort")
    movies = read_table(spark, source_dir, "movies")
    means = segments.counted_cohort_ratings(read_table(spark, source_dir, "ratings"), members, movies, ["cohort"])
    lists = segments.top_movies_per_cohort(means, ["cohort"], n)
    signups = validate_viewers(read_table(spark, source_dir, "signups"), id_col="request_id").valid
    assigned = segments.nearest_centroid(
        segments.encode_viewers(signups, genders, "request_id"), centroids, id_col="request_id"
    )
    return recommend.cohort_lists_for_requests(assigned, lists, movies)


def cold_start_standin(spark: SparkSession, source_dir: str, n: int = 5, k: int = 5) -> DataFrame:
    """Cold-start lists for sign-ups, with the first ``k`` valid viewers standing in for centroids."""
    return _cold_start(
        spark, source_dir, lambda f: materialise(segments.first_viewers_as_centroids(f, k), "centroids"), n, k
    )


def segment_viewers(spark: SparkSession, source_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Cluster valid viewers with k-means; write assignments, centres and the gender encoder."""
    assignments, centres, genders = segments.segment_viewers(read_table(spark, source_dir, "viewers"), k, seed)
    out = fresh_dir(spark, "segments")
    centres.write.parquet(f"{out}/centres")
    genders.write.parquet(f"{out}/gender_index")
    assignments.write.parquet(f"{out}/assignments")
    return spark.read.parquet(f"{out}/assignments")


def recommend_cold_start(spark: SparkSession, source_dir: str, n: int = 5, k: int = 5, seed: int = 42) -> DataFrame:
    """Cold-start lists for sign-ups from learned k-means segments."""
    out = fresh_dir(spark, "cold-start")

    def learned(features: DataFrame) -> DataFrame:
        _, centres = segments.fit_segments(features, k, seed)
        centres.write.parquet(f"{out}/centres")
        return spark.read.parquet(f"{out}/centres")

    return _cold_start(spark, source_dir, learned, n, k)


def segment_summary(spark: SparkSession, source_dir: str, k: int = 5, seed: int = 42, top: int = 3) -> DataFrame:
    """Fit the demographic segments and describe each: size, age, share of women, most-liked genres."""
    viewers = read_table(spark, source_dir, "viewers")
    assignments, _, _ = segments.segment_viewers(viewers, k, seed)
    out = fresh_dir(spark, "segment-summary")
    assignments.write.parquet(out)
    return segments.segment_summary(
        spark.read.parquet(out),
        validate_viewers(viewers).valid,
        read_table(spark, source_dir, "ratings"),
        read_table(spark, source_dir, "movies"),
        top,
    )


def rating_drift_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change of each (gender, age) cohort's mean rating per genre."""
    return segments.rating_drift_by_cohort(
        read_table(spark, source_dir, "ratings"),
        read_table(spark, source_dir, "viewers"),
        read_table(spark, source_dir, "movies"),
    )
