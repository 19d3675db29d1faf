"""Streaming jobs over landing folders of rating files.

Every job reads a landing folder with an explicit schema, records its progress
in a checkpoint folder, and writes through ``foreachBatch`` into batch-keyed
output (see ``changelog``), so a stop or a failure at any point, followed by a
restart on the same checkpoint, neither loses nor repeats rows. Each ``start_*``
returns the running query; ``read_*`` returns the current result table. A landing
folder that is missing is created, and a result table can be read before any
input has arrived: it is empty then.

Landing folders hold Parquet files. Rating text drops land as files of
``(file_name, line_no, line)`` rows, one file per source text file, and are
validated exactly like the batch ingestion. Rating rows land as files of the
stored rating layout, in arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.genres import split_genres
from reelrank.functions.quality import LIKED_STARS, in_scale, valid_rating_row
from reelrank.functions.timecols import epoch_to_timestamp, utc_day_of_timestamp
from reelrank.operators import merge
from reelrank.operators.sizing import attach_single_row
from reelrank.sources import schemas
from reelrank.sources.ingest import validate_rating_lines
from reelrank.sources.keyed_table import keyed_table_exists, merge_rows, read_keyed_table
from reelrank.sources.workspace import ensure_folder
from reelrank.streaming.changelog import open_table, read_appended, read_latest, write_batch

# Ratings may arrive this long after they were made; a day stays open that long.
LATENESS = "31 days"

# Landed files that one micro-batch takes at most; the rest wait for the next one.
FILES_PER_BATCH = 1000


def rating_line_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Rating text lines from files landing in ``landing``, oldest file first, whole files per batch."""
    ensure_folder(spark, landing)
    return (
        spark.readStream.schema(schemas.RATING_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def rating_text_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Lines of plain text files landing in ``landing``; ``line_no`` is null, as a stream does not number lines."""
    ensure_folder(spark, landing)
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(landing)
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line")
    )


def rating_row_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Rating rows from files landing in ``landing``, in arrival order."""
    ensure_folder(spark, landing)
    return (
        spark.readStream.schema(schemas.RATINGS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


# Micro-batch interval of a continuously running job.
DEFAULT_TRIGGER_INTERVAL = "1 minute"


def _start(df: DataFrame, batch_fn, checkpoint: str, output_mode: str, available_now: bool) -> StreamingQuery:
    """Start a ``foreachBatch`` query: drain what has landed and stop, or keep running on an interval."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=DEFAULT_TRIGGER_INTERVAL)
    return writer.start()


# ---------------------------------------------------------------- rating text files


def start_rating_file_ingest(
    spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH, available_now: bool = True,
) -> StreamingQuery:
    """Validate landing rating files and append valid rows and quarantined lines, exactly once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        checked = validate_rating_lines(batch)
        write_batch(checked.valid, table, batch_id)
        write_batch(checked.quarantine, quarantine, batch_id)
        batch.unpersist()

    lines = rating_line_stream(spark, landing, files_per_batch)
    checked = validate_rating_lines(lines)
    open_table(checked.valid, table)
    open_table(checked.quarantine, quarantine)
    return _start(lines, write, checkpoint, "append", available_now)


def start_rating_text_ingest(
    spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH, available_now: bool = True,
) -> StreamingQuery:
    """Validate plain rating text files as they land and append valid rows and quarantined lines, exactly once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = validate_rating_lines(batch)
        write_batch(checked.valid.drop("line_no"), table, batch_id)
        write_batch(checked.quarantine.drop("line_no"), quarantine, batch_id)

    lines = rating_text_stream(spark, landing, files_per_batch)
    checked = validate_rating_lines(lines)
    open_table(checked.valid.drop("line_no"), table)
    open_table(checked.quarantine.drop("line_no"), quarantine)
    return _start(lines, write, checkpoint, "append", available_now)


def read_ingested_ratings(spark: SparkSession, table: str) -> DataFrame:
    """Every valid line ingested so far."""
    return read_appended(spark, table)


# ---------------------------------------------------------------- merging drops into the rating table


def start_rating_upsert(
    spark: SparkSession, ratings: DataFrame, landing: str, table: str, quarantine: str, checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH, available_now: bool = True,
) -> StreamingQuery:
    """Merge landing rating files into the rating table, keeping the latest rating per pair.

    The table starts from the stored history, and every micro-batch updates it in
    place. The winner of a pair is a maximum, so a batch that is replayed changes nothing.
    A batch touches all parts of the table but few rows of each, so its rows wait beside
    them until they are half as many.
    """
    if not keyed_table_exists(spark, table):
        merge_rows(table, merge.table_candidates(ratings), merge.PAIR, merge.best_candidates)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        checked = validate_rating_lines(batch)
        write_batch(checked.quarantine, quarantine, batch_id)
        merge_rows(table, merge.drop_candidates(checked.valid), merge.PAIR, merge.best_candidates, wait=0.5)
        batch.unpersist()

    lines = rating_line_stream(spark, landing, files_per_batch)
    open_table(validate_rating_lines(lines).quarantine, quarantine)
    return _start(lines, write, checkpoint, "append", available_now)


def read_upserted_ratings(spark: SparkSession, table: str) -> DataFrame:
    """The merged rating table: one row per pair with its latest rating and its source."""
    return read_keyed_table(spark, table, merge.best_candidates).select(*merge.MERGED_COLUMNS)


# ---------------------------------------------------------------- rating rows


def start_daily_movie_counts(
    spark: SparkSession, landing: str, table: str, checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH, available_now: bool = True,
) -> StreamingQuery:
    """Valid ratings per movie and UTC day of rating, open for late rows up to ``LATENESS``.

    Event time is when the rating was made or when it arrived, whichever is
    earlier, so a rating dated in the future cannot close days that are still
    open. Its watermark trails by the allowance. Every batch records the new
    totals of the groups it changed; a day can have several, one per day of
    event time.
    """
    rows = rating_row_stream(spark, landing, files_per_batch)
    rated_at = epoch_to_timestamp(F.col("rated_at"))
    valid = rows.where(valid_rating_row(F.col("rating"), F.col("rated_at"))).select(
        "movie_id", "rating", utc_day_of_timestamp(rated_at).alias("day"),
        F.least(rated_at, F.col("received_at")).alias("event_time"),
    )
    counts = (
        valid.withWatermark("event_time", LATENESS)
        .groupBy(F.window("event_time", "1 day").alias("w"), "day", "movie_id")
        .agg(F.count(F.lit(1)).alias("num_ratings"), F.sum("rating").alias("stars"))
        .select(F.col("w.start").alias("event_day"), "day", "movie_id", "num_ratings", "stars")
    )
    open_table(counts, table)
    return _start(counts, lambda b, i: write_batch(b, table, i), checkpoint, "update", available_now)


def read_daily_movie_counts(spark: SparkSession, table: str) -> DataFrame:
    latest = read_latest(spark, table, ["event_day", "day", "movie_id"])
    total = F.sum("num_ratings")
    return latest.groupBy("day", "movie_id").agg(total.alias("num_ratings"), (F.sum("stars") / total).alias("mean_rating"))


def start_running_movie_stats(
    spark: SparkSession, landing: str, table: str, checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH, available_now: bool = True,
) -> StreamingQuery:
    """Running count, mean and latest arrival of in-scale ratings per movie, updated per batch."""
    rows = rating_row_stream(spark, landing, files_per_batch)
    stats = (
        rows.where(in_scale(F.col("rating")))
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("num_ratings"),
            F.sum("rating").alias("stars"),
            F.max("received_at").alias("last_received_at"),
        )
    )

    def newest(totals: DataFrame) -> DataFrame:
        # Totals only grow, so the newest of a movie are the greatest.
        last = F.max(F.struct("num_ratings", "stars", "last_received_at")).alias("last")
        return totals.groupBy("movie_id").agg(last).select("movie_id", "last.*")

    if not keyed_table_exists(spark, table):
        merge_rows(table, spark.createDataFrame([], stats.schema), ["movie_id"], newest)
    return _start(stats, lambda b, i: merge_rows(table, b, ["movie_id"], newest), checkpoint, "update", available_now)


def read_running_movie_stats(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed_table(spark, table).select(
        "movie_id",
        "num_ratings",
        (F.col("stars") / F.col("num_ratings")).alias("mean_rating"),
        "last_received_at",
    )


def start_preferred_genres(
    spark: SparkSession, movies: DataFrame, landing: str, table: str, checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH, available_now: bool = True, min_rating: int = LIKED_STARS,
) -> StreamingQuery:
    """Each viewer's set of liked genre elements, kept as de-duplicated (viewer, genre) state."""
    rows = rating_row_stream(spark, landing, files_per_batch)
    genres = movies.select("movie_id", split_genres(F.col("genres")).alias("genres"))
    pairs = (
        rows.where(F.col("rating") >= min_rating)
        .join(genres, "movie_id")
        .select("user_id", F.explode("genres").alias("genre"))
        .dropDuplicates(["user_id", "genre"])
    )
    open_table(pairs, table)
    return _start(pairs, lambda b, i: write_batch(b, table, i), checkpoint, "append", available_now)


def read_preferred_genres(spark: SparkSession, table: str) -> DataFrame:
    pairs = read_appended(spark, table).distinct()
    return pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("genre")).alias("preferred_genres"))


def start_taste_profiles(
    spark: SparkSession, movies: DataFrame, vocabulary: DataFrame, landing: str, table: str, checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH, available_now: bool = True,
) -> StreamingQuery:
    """Per-viewer sums behind the taste profile on the genre-vocabulary basis.

    Each rating of a movie with a genre list adds 1/len to every element of
    the list that is in the vocabulary, and 1 to the viewer's row count (the
    null genre). The table is the state: every batch adds its own sums to it, one
    row per viewer and genre that it rates, so a batch costs what it holds, however
    many viewers came before.
    """
    rows = rating_row_stream(spark, landing, files_per_batch)
    vocab = vocabulary.agg(F.collect_list("genre").alias("_vocab"))
    lists = movies.select("movie_id", split_genres(F.col("genres")).alias("genres")).where(
        F.col("genres").isNotNull()
    )
    known = attach_single_row(lists, vocab).select(
        "movie_id",
        F.concat(
            F.array(F.struct(F.lit(None).cast("string").alias("genre"), F.lit(1.0).alias("w"))),
            F.transform(
                F.filter("genres", lambda g: F.array_contains(F.col("_vocab"), g)),
                lambda g: F.struct(g.alias("genre"), (F.lit(1.0) / F.size("genres")).alias("w")),
            ),
        ).alias("parts"),
    )

    def sums(ratings: DataFrame) -> DataFrame:
        parts = ratings.join(known, "movie_id").select("user_id", F.inline("parts"))
        return parts.groupBy("user_id", "genre").agg(F.sum("w").alias("total"))

    open_table(sums(rows), table)
    return _start(rows, lambda b, i: write_batch(sums(b), table, i), checkpoint, "append", available_now)


def read_taste_profiles(spark: SparkSession, table: str, vocabulary: DataFrame) -> DataFrame:
    """Profiles from the sums of all batches: each vocabulary genre's total over the viewer's row count."""
    genres = [row.genre for row in vocabulary.orderBy("idx").collect()]
    genre, total = F.col("genre"), F.col("total")
    sums = [F.sum(F.when(genre == name, total).otherwise(0.0)).alias(f"_s{i}") for i, name in enumerate(genres)]
    per_user = read_appended(spark, table).groupBy("user_id").agg(F.sum(F.when(genre.isNull(), total)).alias("_n"), *sums)
    profile = F.array(*[F.col(f"_s{i}") / F.col("_n") for i in range(len(genres))]).cast("array<double>")
    return per_user.select("user_id", profile.alias("profile"))
