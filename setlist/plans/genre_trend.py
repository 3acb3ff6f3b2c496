"""How the popularity of each genre's artists develops from month to month.

An artist counts in every month from its first export on, with the values it was last exported with. Instead of a
row per artist and month, each change of an artist enters and leaves its genres' sums once; running totals
over the months of a genre give the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setlist.plans.artist_star import STAGE_CTE, staged_exports
from setlist.session import materialize

_SUMS = ["artists", "popularity", "newcomers", "change"]


def monthly_states(stage: DataFrame) -> DataFrame:
    """``(artist_id, month, popularity, genres)``: the last staged row of each artist in each month it was exported in,
    its genres as a list of distinct ones."""
    last = F.max(F.struct("exported_at", "export_batch", "row_no", "popularity", "genres")).alias("last")
    genres = F.array_distinct(F.filter(F.split("last.genres", ", "), lambda genre: genre != ""))
    months = stage.groupBy("artist_id", F.trunc("exported_at", "month").alias("month")).agg(last)
    return months.select("artist_id", "month", "last.popularity", genres.alias("genres"))


def genre_trend(stage: DataFrame) -> DataFrame:
    """``(month, genre, artists, avg_popularity, avg_change)`` for every month from the first export to the last.
    ``avg_change`` compares each artist with itself a month before and leaves out artists new in the month."""
    states = materialize(monthly_states(stage))
    end = states.agg(F.add_months(F.max("month"), 1)).first()[0]
    by_month = Window.partitionBy("artist_id").orderBy("month")
    before, until = F.lag("popularity").over(by_month), F.lead("month").over(by_month)
    periods = states.select("*", before.alias("before"), until.alias("until"))

    def entry(month: str, artists: int, newcomers: Column, change: Column) -> Column:
        sums = [F.lit(artists), F.col("popularity") * artists, newcomers, change]
        return F.struct(F.col(month).alias("month"), *[value.cast("long").alias(name) for name, value in zip(_SUMS, sums)])

    start = entry("month", 1, F.col("before").isNull(), F.coalesce(F.col("popularity") - F.col("before"), F.lit(0)))
    leave = entry("until", -1, F.lit(0), F.lit(0))
    steps = periods.withColumn("genre", F.explode("genres")).select("genre", F.inline(F.array(start, leave))).where("month is not null")
    sums = steps.groupBy("genre", "month").agg(*[F.sum(name).alias(name) for name in _SUMS])
    of_genre = Window.partitionBy("genre").orderBy("month")
    running = sums.select(
        "genre", F.col("month").alias("since"), "newcomers", "change",
        *[F.sum(name).over(of_genre).alias(name) for name in ("artists", "popularity")],
        F.coalesce(F.lead("month").over(of_genre), F.lit(end)).alias("until"),
    )
    months = F.sequence("since", F.add_months("until", -1), F.expr("interval 1 month"))
    fresh = F.col("month") == F.col("since")  # later months repeat the totals: nobody is new and nothing changes
    known = F.col("artists") - F.when(fresh, F.col("newcomers")).otherwise(0)
    return running.where("artists > 0").withColumn("month", F.explode(months)).select(
        "month", "genre", "artists", (F.col("popularity") / F.col("artists")).alias("avg_popularity"),
        F.when(known > 0, F.when(fresh, F.col("change")).otherwise(0) / known).alias("avg_change"),
    )


def genre_popularity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The trend of every genre in the artist exports."""
    return genre_trend(staged_exports(spark, folder, "exported_at"))


# DuckDB SQL stating what the query above returns (tables registered as views).
GENRE_POPULARITY_TREND_SQL = f"""WITH {STAGE_CTE},
stamped AS (
    SELECT DISTINCT s.*, e.exported_at FROM stage s JOIN artist_exports e
    ON s.export_batch = e.export_batch AND s.row_no = e.row_no AND s.artist_id = e.id
),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(exported_at)), max(exported_at), INTERVAL 1 MONTH)) AS DATE) AS month FROM stamped
),
states AS (
    SELECT month, artist_id, popularity, genres
    FROM months JOIN stamped ON exported_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, artist_id ORDER BY exported_at DESC, export_batch DESC, row_no DESC) = 1
),
changes AS (
    SELECT s.*, s.popularity - p.popularity AS change
    FROM states s LEFT JOIN states p ON p.artist_id = s.artist_id AND p.month = s.month - INTERVAL 1 MONTH
),
singles AS (SELECT DISTINCT month, artist_id, popularity, change, unnest(string_split(genres, ', ')) AS genre FROM changes)
SELECT month, genre, count(*) AS artists, avg(popularity) AS avg_popularity, avg(change) AS avg_change
FROM singles WHERE genre <> '' GROUP BY month, genre"""
