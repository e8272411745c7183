"""Mixing sources of text to target weights.

Targets are shares of a budget of words, limited to a number of passes over each source. They are
turned into whole blocks of equally many words by Sainte-Laguë apportionment: first between the
sources, then between the shards of each source. A shard lays its documents end to end in seeded
order and gives its first blocks, so all but one of its documents are taken whole or not at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gigtable.llm.columns import packed, unpacked
from gigtable.sources.tables import materialize, read_table

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: float) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``.

    The sources, ordered by code point with null last, weigh ``weights``, repeating. Together they
    get ``share`` times all words. A source stops at ``passes`` times its size; the excess is shared
    again by weight until no source is above. The table has one row per source, so its windows run
    in one task.
    """
    order = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(order - 1, F.lit(len(weights))) + 1)
    s = sizes.withColumn("weight", weight).withColumn("most", passes * F.col("source_size")) \
        .withColumn("fill", F.col("most") / F.col("weight"))
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    before = W.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    s = s.withColumn("budget", share * F.sum("source_size").over(everything)) \
        .withColumn("left", F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        .withColumn("to_share", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    # Sorted by how soon they fill up, a source is full if its even share of what is left fills it.
    s = s.withColumn("full", F.col("fill") <= F.col("left") / F.col("to_share"))
    spent = F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * (F.col("budget") - spent) / open_weight)
    return s.select("source", "source_size", target.alias("target"))


def apportion(parties: DataFrame, group: Sequence[str], party: str, votes: str, seats: str) -> DataFrame:
    """``parties`` with ``quota``: its share of the group's ``seats`` by Sainte-Laguë.

    Seat k of a party has the quotient votes / (2k - 1), and the highest quotients win; ties go to
    the smaller ``party``. Seats that any outcome must include are given at once, so that at most
    two quotients per party on average need to be ranked, however many seats there are.
    """
    g = W.partitionBy(*group)
    n, v = F.count(F.lit(1)).over(g), F.greatest(F.sum(votes).over(g), F.lit(1e-9))
    p = parties.withColumn("_per_vote_low", F.greatest(F.col(seats) - n / 2, F.lit(0)) / v) \
        .withColumn("_per_vote_high", (F.col(seats) + n / 2) / v)
    p = p.withColumn("_sure", F.greatest(F.ceil(F.col(votes) * F.col("_per_vote_low") - 0.5), F.lit(0))) \
        .withColumn("_most", F.floor(F.col(votes) * F.col("_per_vote_high") + 0.5)) \
        .withColumn("_open", F.col(seats) - F.sum("_sure").over(g))
    tried = p.where(F.col("_most") > F.col("_sure")) \
        .select(*group, party, "_open", votes, F.explode(F.sequence(F.col("_sure") + 1, F.col("_most"))).alias("_k"))
    rank = F.row_number().over(g.orderBy(F.desc(F.col(votes) / (2 * F.col("_k") - 1)), party))
    won = tried.withColumn("_rank", rank).where(F.col("_rank") <= F.col("_open")) \
        .groupBy(*group, party).agg(F.count(F.lit(1)).alias("_won"))
    return p.join(won, [*group, party], "left") \
        .withColumn("quota", F.col("_sure") + F.coalesce("_won", F.lit(0))) \
        .drop("_per_vote_low", "_per_vote_high", "_sure", "_most", "_open", "_won")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, passes: int = 2,
                block_words: int = 16, shard_words: int = 1 << 20, seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, the words that the mix takes.

    ``docs`` has doc_id, text and source; columns of the four new names are replaced. A document
    gives all its words ``taken // size`` times and then its first ``taken % size`` words. Null text
    has no words; null is a source like any other; equal rows share evenly what their place in the
    order gives; an empty table stays empty. The same rows, parameters and seed give the same mix.

    Only thin rows are shuffled: a source's documents are dealt into shards of about ``shard_words``
    words by a hash, and each shard's quota is a cut in the order of its hashes, which the documents
    then look up in a join with one row per shard. A source with most of the corpus is many shards.
    """
    new = ("size", "source_size", "target", "taken")
    columns = [c for c in docs.columns if c.lower() not in new]
    keyed = packed(docs.select(*[f"`{c}`" for c in columns]), ("doc_id", "text", "source")) \
        .withColumn("size", n_words(F.col("text"))).withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "text"))
    thin = materialize(keyed.groupBy("source", "_key").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")),
                       "mix-sizes")
    sources = source_targets(thin.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, passes)
    sources = sources.withColumn("source_no", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))) \
        .withColumn("n_shards", F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words)) \
        .withColumn("blocks", F.round(F.sum("target").over(W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)) / block_words)) \
        .withColumn("_all", F.lit(0))
    sources = materialize(apportion(sources, ["_all"], "source_no", "target", "blocks").drop("_all", "blocks"), "mix-sources")

    def sharded(df: DataFrame, columns: list[str]) -> DataFrame:
        s = sources.withColumnRenamed("source", "_source")
        return df.join(s, df["source"].eqNullSafe(s["_source"])) \
            .withColumn("shard", F.pmod(F.col("_key"), F.col("n_shards"))).select(*columns)

    in_shards = sharded(thin, ["source_no", "shard", "_key", "words", "rows", F.col("quota").alias("source_quota")])
    shards = in_shards.groupBy("source_no", "shard").agg(F.sum("words").alias("shard_size"), F.first("source_quota").alias("source_quota"))
    quotas = apportion(shards, ["source_no"], "shard", "shard_size", "source_quota") \
        .select("source_no", "shard", "shard_size", (F.col("quota") * block_words).alias("shard_words"))
    along = W.partitionBy("source_no", "shard").orderBy("_key").rowsBetween(W.unboundedPreceding, -1)
    line = in_shards.withColumn("start", F.coalesce(F.sum("words").over(along), F.lit(0))).join(quotas, ["source_no", "shard"])
    full = F.least(F.floor(F.col("shard_words") / F.greatest("shard_size", F.lit(1))), F.lit(passes))
    rest = F.when(full < passes, F.col("shard_words") - full * F.col("shard_size")).otherwise(0)
    # The document in which the last pass of a shard ends; those before it are taken once more.
    cuts = line.withColumn("full", full).withColumn("rest", rest) \
        .where((F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("words"))) \
        .select("source_no", "shard", "full", F.col("_key").alias("cut"),
                F.floor((F.col("rest") - F.col("start")) / F.col("rows")).alias("part"))
    placed = sharded(keyed, [F.col(c) for c in keyed.columns] + ["source_size", "target", "source_no", "shard"]).join(cuts, ["source_no", "shard"], "left")
    more = F.when(F.col("_key") < F.col("cut"), F.col("size")).when(F.col("_key") == F.col("cut"), F.least("part", "size")).otherwise(0)
    taken = F.coalesce(F.when(F.col("full") < passes, F.col("full") * F.col("size") + more),
                       F.coalesce("full", F.lit(passes)) * F.col("size"))
    mixed = placed.withColumn("taken", taken.cast("long"))
    return unpacked(mixed.select("doc_id", "text", "source", "others", *new), columns)


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its word number ``n``, white space kept."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*+{WORD}"), F.lit(0)), F.lit(1), n), "")


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The texts of a mix: a row per document and pass over it, without documents not taken.

    ``pass`` counts from 1; the last pass over a document may hold only its first words.
    """
    passes = F.ceil(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    rows = mixed.where("taken > 0").withColumn("pass", F.explode(F.sequence(F.lit(1), passes)))
    left = (F.col("taken") - (F.col("pass") - 1) * F.col("size")).cast("int")
    text = F.when(left >= F.col("size"), F.col("text")).otherwise(first_words(F.col("text"), left))
    return rows.withColumn("text", text)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, size, source_size, target and taken of every document in the mix of all sources."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
