"""Reports on performers and genre tags (array columns of the clean table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gigtable.functions.text import lineup_parts
from gigtable.operators import segmentation, stats
from gigtable.plans.clean import clean_events, kept_rows, raw_listings
from gigtable.sources.tables import materialize


def performer_rows(clean: DataFrame) -> DataFrame:
    """(Edition, performer) once per clean row that lists the performer."""
    return clean.select("Edition", F.explode(F.array_distinct("Lineup")).alias("performer"))


def tag_rows(clean: DataFrame) -> DataFrame:
    """(Edition, tag) once per clean row that carries the tag."""
    return clean.select("Edition", F.explode(F.array_distinct("Genre")).alias("tag"))


def appearances(clean: DataFrame) -> DataFrame:
    return performer_rows(clean).groupBy("Edition", "performer").agg(F.count(F.lit(1)).alias("events"))


def performer_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return appearances(clean_events(spark, tables_dir))


def whole_names(lineups: DataFrame) -> DataFrame:
    """``lineups`` (raw_lineup, never NULL) with ``performers``: whole names, also where a separator is missing or stands in a name.

    Parts between separators are cut only where that is likelier by how often the names occur in all line-ups.
    """
    rows = lineups.withColumn("parts", lineup_parts(F.col("raw_lineup")))
    cuts = materialize(segmentation.cut_joined_names(rows.select(F.explode("parts").alias("part"))), "cut_names")
    parts = rows.distinct().select("raw_lineup", F.posexplode("parts").alias("at", "part")).join(cuts, "part", "left")
    # Most line-ups have no part to cut and keep their parts; only the others are put together again.
    changed = parts.groupBy("raw_lineup").agg(
        F.flatten(F.array_sort(F.collect_list(F.struct("at", F.coalesce("names", F.array("part")).alias("names"))))["names"]).alias("cut"),
        F.count("names").alias("n_cut")).where("n_cut > 0").select("raw_lineup", "cut")
    return rows.join(changed, "raw_lineup", "left").select(*lineups.columns, F.coalesce("cut", "parts").alias("performers"))


def whole_lineup_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = kept_rows(raw_listings(spark, tables_dir)).where("lineup is not null")
    return whole_names(kept.select(F.col("lineup").alias("raw_lineup")))


def top_performers(spark: SparkSession, tables_dir: str, top: int = 25) -> DataFrame:
    totals = performer_rows(clean_events(spark, tables_dir)).groupBy("performer").agg(F.count(F.lit(1)).alias("events"))
    return stats.global_top(totals, [F.desc("events"), F.asc("performer")], top).select("rank", "performer", "events")


def performer_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    app = appearances(clean_events(spark, tables_dir))
    return app.groupBy("performer").agg(
        F.min("Edition").alias("first_edition"), F.max("Edition").alias("last_edition"),
        F.count("Edition").alias("editions"), F.sum("events").alias("events"))


def returning_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    app = appearances(clean_events(spark, tables_dir)).where(F.col("Edition").isNotNull()).select("Edition", "performer")
    before = app.select((F.col("Edition") + 1).alias("Edition"), "performer", F.lit(True).alias("_ret"))
    joined = app.join(before, ["Edition", "performer"], "left")
    return joined.groupBy("Edition").agg(F.count(F.lit(1)).alias("performers"), F.count("_ret").alias("returning")) \
        .withColumn("share", F.col("returning") / F.col("performers"))


def approx_distinct_performers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct performers per edition (relative error ~rsd)."""
    rows = performer_rows(clean_events(spark, tables_dir)).where(F.col("Edition").isNotNull())
    return rows.groupBy("Edition").agg(F.approx_count_distinct("performer", rsd).cast("double").alias("approx_performers"))


def approx_top_performers(spark: SparkSession, tables_dir: str, share: float = 0.0045, tracked: int = 1 << 14) -> DataFrame:
    """Heavily booked performers per edition: those with at least ``share`` of its performer bookings.

    Each edition keeps a frequent-items sketch of at most ``tracked`` performers, so memory is
    bounded whatever their number; a count is off by at most about 3.5 / ``tracked`` of all bookings.
    """
    rows = performer_rows(clean_events(spark, tables_dir)).where(F.col("Edition").isNotNull())
    top = rows.groupBy("Edition").agg(F.expr(f"approx_top_k(performer, {int(1 / share) + 1}, {tracked})").alias("top"), F.count("performer").alias("_all"))
    return top.select("Edition", "_all", F.inline("top")).where(F.col("count") >= share * F.col("_all")) \
        .select("Edition", F.col("item").alias("performer"), F.col("count").cast("double").alias("approx_events"))


def genre_counts(clean: DataFrame) -> DataFrame:
    return tag_rows(clean).groupBy("Edition", "tag").agg(F.count(F.lit(1)).alias("events"))


def genre_counts_by_edition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_counts(clean_events(spark, tables_dir))


def top_genres_per_edition(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    counts = genre_counts(clean_events(spark, tables_dir)).where(F.col("Edition").isNotNull())
    ranked = stats.rank_within(counts, ["Edition"], [F.desc("events"), F.asc("tag")], top)
    return ranked.select("Edition", "rank", "tag", "events")


def tag_totals(events: DataFrame, *by: str) -> DataFrame:
    """(``by``, tag, n): tagged events per group and tag, and in the row without a tag those of the whole group.

    Both counts come from one pass over the events; what follows reads only this short table.
    """
    tags = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("Genre"))
    return events.where(F.size("Genre") > 0).select(*by, F.explode(tags).alias("tag")).groupBy(*by, "tag").agg(F.count(F.lit(1)).alias("n"))


def genre_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = tag_totals(clean_events(spark, tables_dir).where(F.col("Edition").isNotNull()), "Edition")
    edition, year_before = Window.partitionBy("Edition"), Window.partitionBy("tag").orderBy("Edition").rangeBetween(-1, -1)
    whole = lambda c: F.max(F.when(F.col("tag").isNull(), F.col(c))).over(edition)
    shares = totals.withColumn("share", F.col("n") / whole("n")).withColumn("before", F.max("share").over(year_before)) \
        .withColumn("compared", whole("before").isNotNull())
    return shares.where("tag is not null").select(
        "Edition", "tag", "share", F.when(F.col("compared"), F.coalesce("before", F.lit(0.0))).alias("prev_share")) \
        .withColumn("delta", F.col("share") - F.col("prev_share"))


def top_tags(totals: DataFrame, key: str) -> DataFrame:
    """(``key``, top_tag, top_tag_events, tagged_events) from ``tag_totals``; the first in order of equally frequent tags."""
    first = F.min(F.when(F.col("tag").isNotNull(), F.struct((-F.col("n")).alias("n"), "tag")))
    found = totals.groupBy(key).agg(first.alias("top"), F.max(F.when(F.col("tag").isNull(), F.col("n"))).alias("tagged_events"))
    return found.select(key, F.col("top.tag").alias("top_tag"), (-F.col("top.n")).alias("top_tag_events"), "tagged_events")


def performer_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each performer's most frequent genre tag over the tagged events they played."""
    played = clean_events(spark, tables_dir).where(F.size("Lineup") > 0).select(F.explode(F.array_distinct("Lineup")).alias("performer"), "Genre")
    return top_tags(tag_totals(played, "performer"), "performer")


def venue_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    venues = clean_events(spark, tables_dir).where(F.col("VenueName").isNotNull())
    return top_tags(tag_totals(venues, "VenueName"), "VenueName").withColumn("share", F.col("top_tag_events") / F.col("tagged_events"))


def lineup_growth_by_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average line-up size per venue and edition, with its change since the venue's previous edition."""
    rows = clean_events(spark, tables_dir).where(
        F.col("Edition").isNotNull() & F.col("VenueName").isNotNull() & F.col("Lineup").isNotNull())
    per_edition = rows.groupBy("VenueName", "Edition").agg(F.count(F.lit(1)).alias("events"), F.avg(F.size("Lineup")).alias("avg_performers"))
    w = Window.partitionBy("VenueName").orderBy("Edition")
    return per_edition.withColumns({"prev_edition": F.lag("Edition").over(w), "prev_avg_performers": F.lag("avg_performers").over(w)}) \
                      .withColumn("change", F.col("avg_performers") - F.col("prev_avg_performers"))


# ---- reference SQL (DuckDB) over the clean relation of clean.with_clean_sql ----------------

_PERFORMERS = "SELECT Edition, unnest(list_distinct(Lineup)) AS performer FROM clean"
_TAGS = "SELECT Edition, unnest(list_distinct(Genre)) AS tag FROM clean"
PERFORMER_APPEARANCES_SQL = f"SELECT Edition, performer, count(*) AS events FROM ({_PERFORMERS}) GROUP BY ALL"
TOP_PERFORMERS_SQL = ("SELECT CAST(rank AS INTEGER) AS rank, performer, events FROM (SELECT performer, count(*) AS events, "
                      "row_number() OVER (ORDER BY count(*) DESC, performer) AS rank "
                      f"FROM ({_PERFORMERS}) GROUP BY performer) WHERE rank <= 25")
PERFORMER_SPAN_SQL = ("SELECT performer, min(Edition) AS first_edition, max(Edition) AS last_edition, "
                      "count(Edition) AS editions, sum(events) AS events FROM "
                      f"({PERFORMER_APPEARANCES_SQL}) GROUP BY performer")
RETURNING_PERFORMERS_SQL = (f"WITH app AS (SELECT DISTINCT Edition, performer FROM ({_PERFORMERS}) WHERE Edition IS NOT NULL) "
                            "SELECT a.Edition, count(*) AS performers, count(b.performer) AS returning, "
                            "count(b.performer) / count(*) AS share FROM app AS a LEFT JOIN app AS b "
                            "ON b.Edition = a.Edition - 1 AND b.performer = a.performer GROUP BY a.Edition")
LINEUP_GROWTH_SQL = ("SELECT VenueName, Edition, events, a AS avg_performers, lag(Edition) OVER w AS prev_edition, "
                     "lag(a) OVER w AS prev_avg_performers, a - lag(a) OVER w AS change FROM (SELECT VenueName, Edition, "
                     "count(*) AS events, avg(len(Lineup)) AS a FROM clean WHERE Edition IS NOT NULL AND VenueName IS NOT NULL "
                     "AND Lineup IS NOT NULL GROUP BY VenueName, Edition) WINDOW w AS (PARTITION BY VenueName ORDER BY Edition)")
GENRE_COUNTS_SQL = f"SELECT Edition, tag, count(*) AS events FROM ({_TAGS}) GROUP BY ALL"
TOP_GENRES_SQL = ("SELECT Edition, CAST(rank AS INTEGER) AS rank, tag, events FROM (SELECT Edition, tag, count(*) AS events, "
                  "row_number() OVER (PARTITION BY Edition ORDER BY count(*) DESC, tag) AS rank "
                  f"FROM ({_TAGS}) WHERE Edition IS NOT NULL GROUP BY Edition, tag) WHERE rank <= 5")
GENRE_SHARE_TREND_SQL = (
    "WITH tagged AS (SELECT Edition, count(*) AS tagged FROM clean WHERE Edition IS NOT NULL AND len(Genre) > 0 "
    f"GROUP BY Edition), counts AS (SELECT Edition, tag, count(*) AS events FROM ({_TAGS}) "
    "WHERE Edition IS NOT NULL GROUP BY ALL), share AS (SELECT c.Edition, c.tag, c.events / t.tagged AS share "
    "FROM counts AS c JOIN tagged AS t USING (Edition)) "
    "SELECT s.Edition, s.tag, s.share, CASE WHEN pt.tagged > 0 THEN coalesce(p.share, 0.0) END AS prev_share, "
    "s.share - CASE WHEN pt.tagged > 0 THEN coalesce(p.share, 0.0) END AS delta FROM share AS s "
    "LEFT JOIN share AS p ON p.Edition = s.Edition - 1 AND p.tag = s.tag "
    "LEFT JOIN tagged AS pt ON pt.Edition = s.Edition - 1")


def _pairs_sql(col: str, a: str, b: str, having: str = "") -> str:
    return (f"WITH r AS (SELECT row_number() OVER () AS rid, list_distinct({col}) AS l FROM clean), "
            f"x AS (SELECT rid, unnest(l) AS v FROM r) SELECT x1.v AS {a}, x2.v AS {b}, count(*) AS events "
            f"FROM x AS x1 JOIN x AS x2 ON x1.rid = x2.rid AND x1.v < x2.v GROUP BY x1.v, x2.v {having}")


CO_BILLED_PAIRS_SQL = _pairs_sql("Lineup", "performer_a", "performer_b", "HAVING count(*) >= 2")
GENRE_PAIRS_SQL = _pairs_sql("Genre", "tag_a", "tag_b")
PERFORMER_GENRE_PROFILE_SQL = (
    "WITH r AS (SELECT row_number() OVER () AS rid, list_distinct(Lineup) AS ps, list_distinct(Genre) AS ts "
    "FROM clean WHERE len(Lineup) > 0 AND len(Genre) > 0), p AS (SELECT rid, unnest(ps) AS performer FROM r), "
    "t AS (SELECT rid, unnest(ts) AS tag FROM r), pt AS (SELECT performer, tag, count(*) AS n FROM p JOIN t USING (rid) "
    "GROUP BY ALL), best AS (SELECT performer, tag, n, row_number() OVER (PARTITION BY performer ORDER BY n DESC, tag) AS k "
    "FROM pt), tagged AS (SELECT performer, count(*) AS tagged_events FROM p GROUP BY performer) "
    "SELECT b.performer, b.tag AS top_tag, b.n AS top_tag_events, g.tagged_events FROM best AS b "
    "JOIN tagged AS g USING (performer) WHERE b.k = 1")
VENUE_GENRE_PROFILE_SQL = (
    "WITH r AS (SELECT row_number() OVER () AS rid, VenueName, list_distinct(Genre) AS ts FROM clean "
    "WHERE VenueName IS NOT NULL AND len(Genre) > 0), vt AS (SELECT VenueName, unnest(ts) AS tag FROM r), "
    "c AS (SELECT VenueName, tag, count(*) AS n FROM vt GROUP BY ALL), best AS (SELECT VenueName, tag, n, "
    "row_number() OVER (PARTITION BY VenueName ORDER BY n DESC, tag) AS k FROM c), "
    "tagged AS (SELECT VenueName, count(*) AS tagged_events FROM r GROUP BY VenueName) "
    "SELECT b.VenueName, b.tag AS top_tag, b.n AS top_tag_events, g.tagged_events, b.n / g.tagged_events AS share "
    "FROM best AS b JOIN tagged AS g USING (VenueName) WHERE b.k = 1")
