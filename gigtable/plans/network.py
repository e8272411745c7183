"""Relations between performers, genres, names and addresses: pairs, communities, ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigtable.functions import text
from gigtable.operators import graph, similarity, spatial
from gigtable.plans.clean import clean_events, featured_rows, inside_city_box, raw_listings
from gigtable.plans.preset import SITE
from gigtable.sources.tables import materialize


def co_billed_pairs(spark: SparkSession, tables_dir: str, min_events: int = 2) -> DataFrame:
    """Performer pairs billed together on at least ``min_events`` events."""
    counts = graph.pair_counts(clean_events(spark, tables_dir), "Lineup")
    return counts.where(F.col("events") >= min_events).select(
        F.col("a").alias("performer_a"), F.col("b").alias("performer_b"), "events")


def genre_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = graph.pair_counts(clean_events(spark, tables_dir), "Genre")
    return counts.select(F.col("a").alias("tag_a"), F.col("b").alias("tag_b"), "events")


def _lineup_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    sets = graph.checkpointed(graph.item_sets(clean_events(spark, tables_dir), "Lineup"))
    nodes = sets.select(F.explode("items").alias("id")).distinct()
    return sets, nodes, graph.star_edges(sets)


def performer_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the co-billing graph, named by their smallest performer."""
    _, nodes, edges = _lineup_graph(spark, tables_dir)
    comp = graph.connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("performer"), F.col("component").alias("community"), "size")


def performer_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of performers in the undirected co-billing graph (every co-billed pair an edge)."""
    sets, names = graph.numbered(graph.item_sets(clean_events(spark, tables_dir), "Lineup"))
    edges = sets.select(F.explode(graph.pairs_of(F.col("items"))).alias("p")).select(
        F.col("p.a").alias("src"), F.col("p.b").alias("dst")).distinct()
    return graph.pagerank(names, edges).join(names, "id").select(F.col("item").alias("performer"), "rank")


def venue_address_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address spellings linked through a shared venue label or shared exact coordinates."""
    rows = featured_rows(raw_listings(spark, tables_dir)).where(F.col("Address").isNotNull())
    nodes = rows.select(F.col("Address").alias("id")).distinct()

    def linked_by(*cols):
        pairs = rows.where(F.col(cols[0]).isNotNull() & F.col(cols[-1]).isNotNull()).select(*cols, "Address").distinct()
        hub = pairs.groupBy(*cols).agg(F.min("Address").alias("src"))
        return pairs.join(hub, list(cols)).select("src", F.col("Address").alias("dst"))

    edges = linked_by("LocationLabel").unionByName(linked_by("Latitude", "Longitude"))
    comp = graph.connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(F.col("id").alias("Address"), F.col("component").alias("cluster"),
                                                "cluster_size")


def near_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different event names of one edition whose word sets have Jaccard similarity >= 0.8."""
    names = materialize(clean_events(spark, tables_dir).where(F.col("Edition").isNotNull() & F.col("EventName").isNotNull())
                        .select("Edition", "EventName").distinct(), "names")
    words = names.withColumn("_w", text.title_words(F.col("EventName")))
    pairs = similarity.similar_pairs(words, "Edition", "EventName", "_w", 4, 5)
    return pairs.select("Edition", F.col("key_a").alias("name_a"), F.col("key_b").alias("name_b"), "jaccard")


def event_hotspots(spark: SparkSession, tables_dir: str, near_m: float = 400, least: int = 5) -> DataFrame:
    """Where venues cluster in the city: each place with its events, and the dense area that it belongs to."""
    events = inside_city_box(spark, tables_dir).groupBy(F.struct("Latitude", "Longitude").alias("point")).agg(F.count(F.lit(1)).alias("events"))
    areas = spatial.density_clusters(events, near_m, least, SITE.city.lat_high)
    return events.join(areas, "point").select("point.Latitude", "point.Longitude", "events", "is_core",
                                              F.col("area.Latitude").alias("area_latitude"), F.col("area.Longitude").alias("area_longitude"))
