"""Which venue spellings are one venue, though several venues may share an address.

Labels at one place (a street address, or exact coordinates) either name one venue or are as unlike as
any two labels. How alike labels of one venue are is learnt from the mixture of both found at the places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from gigtable.operators.graph import connected_components
from gigtable.operators.linkage import match_score, match_weights
from gigtable.plans.clean import featured_rows, raw_listings
from gigtable.sources.tables import materialize

#: Likeness of two labels: no common word; common words, but not the telling one of either; that one; all words of one.
LIKENESS = 4


def venue_records(rows: DataFrame) -> DataFrame:
    """(id, LocationLabel, Address, words, core, places) for each distinct pair of label and address.

    ``core`` is the label's telling word, the one found at the fewest addresses, or the first of these.
    """
    at = F.when(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull(), F.concat_ws(",", "Latitude", "Longitude"))
    records = rows.where("LocationLabel is not null and Address is not null").groupBy("LocationLabel", "Address").agg(F.collect_set(at).alias("at"))
    words = F.array_distinct(F.array_remove(F.split(F.upper("LocationLabel"), " "), ""))
    records = records.withColumn("words", words).where(F.size("words") > 0) \
        .withColumn("places", F.array_append(F.col("at"), F.concat(F.lit("="), "Address"))).withColumn("id", F.xxhash64("LocationLabel", "Address"))
    records = materialize(records.drop("at"), "venue_records")
    each = records.select("id", "Address", F.posexplode("words").alias("nth", "word"))
    spread = each.groupBy("word").agg(F.count_distinct("Address").alias("addresses"))
    core = each.join(spread, "word").groupBy("id").agg(F.min_by("word", F.struct("addresses", "nth")).alias("core"))
    return records.join(core, "id")


def compared(pairs: DataFrame) -> DataFrame:
    """``pairs`` of records ``a`` and ``b`` with the ``likeness`` of their labels."""
    a, b = F.col("a"), F.col("b")
    shared = F.size(F.array_intersect(a["words"], b["words"]))
    telling = F.array_contains(a["words"], b["core"]) | F.array_contains(b["words"], a["core"])
    return pairs.withColumn("likeness", F.when(shared == F.least(F.size(a["words"]), F.size(b["words"])), 3)
                            .when(telling, 2).when(shared > 0, 1).otherwise(0))


def identify_venues(rows: DataFrame) -> DataFrame:
    """(LocationLabel, Address, venue_id) for each distinct pair of label and address in ``rows``; one id is one venue.

    Pairs without a label, a word in it or an address are left out. Labels are linked only where they share a place and the telling
    word of one; venues are what links connect. The work is that of the labels that share both.
    """
    records = materialize(venue_records(rows), "venues")
    one = F.struct("id", "words", "core")
    there = records.select(F.explode("places").alias("place"), one.alias("b"))
    # Neighbours by hash: as many pairs as records, so a place with many labels counts no more than it has of them.
    neighbours = there.withColumn("a", F.lag("b").over(W.partitionBy("place").orderBy(F.xxhash64("b.id")))).where("a is not null")
    bucket = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(max(records.count() // 2, 1)))
    dealt = records.select(bucket.alias("bucket"), one.alias("b"))
    chance = dealt.withColumnRenamed("b", "a").join(dealt, "bucket").where("a.id < b.id")
    weights = match_weights(compared(neighbours), compared(chance), {"likeness": LIKENESS})
    by_core = records.select(F.explode("places").alias("place"), F.col("core").alias("word"), one.alias("a"))
    candidates = by_core.join(there.withColumn("word", F.explode("b.words")), ["place", "word"]).where("a.id != b.id")
    links = compared(candidates).where(match_score(weights) > 0).select(F.col("a.id").alias("src"), F.col("b.id").alias("dst"))
    venues = connected_components(records, links)
    return records.join(venues, "id").select("LocationLabel", "Address", F.col("component").alias("venue_id"))


def venue_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identify_venues(featured_rows(raw_listings(spark, tables_dir)))
