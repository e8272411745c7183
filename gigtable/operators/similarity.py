"""Exact set-similarity self-join.

Sets that are similar enough differ in few tokens. Those that differ in one meet by a hash of all
the tokens that they share, so only similar sets ever meet, however common their tokens are.

Only long sets can differ in more. For them, two sets with Jaccard similarity >= t = num/den must share a token among
the first |x| - ceil(t*|x|) + 1 tokens of each, once every set is sorted by one global token
order (rarest first). Joining on those prefix tokens finds every such pair; the exact
similarity then removes the rest. Rare-first prefixes and joining on the size too keep the candidate groups small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def similar_pairs(df: DataFrame, group: str, key: str, tokens: str, num: int = 4, den: int = 5) -> DataFrame:
    """Pairs (group, key_a < key_b, jaccard) of rows with Jaccard(tokens) >= num/den.

    Each different set is compared once, however many rows have it. Sets are told apart by 128 bits of hash.
    """
    words = F.array_sort(F.array_distinct(F.array_compact(tokens)))
    rows = df.select(group, key, words.alias("_t")).where(F.size("_t") > 0).select(group, key, "_t", _hashed(F.col("_t")).alias("_set"))
    sets = rows.groupBy(group, "_set").agg(F.any_value("_t").alias("_t"))
    # Sets that differ in two tokens or more have at least 2 * den / (den - num) in all, and each has num/den of those.
    long = sets.where((den - num) * F.size("_t") >= 2 * num)
    similar = _one_token_apart(sets, group, num, den).unionByName(_further_apart(long, group, "_set", num, den)) \
        .unionByName(sets.select(group, F.col("_set").alias("key_a"), F.col("_set").alias("key_b"), F.lit(1.0).alias("jaccard")))
    x, y = (rows.select(group, F.col("_set").alias(f"key_{i}"), F.col(key).alias(name)) for i, name in (("a", "_x"), ("b", "_y")))
    pairs = similar.join(x, [group, "key_a"]).join(y, [group, "key_b"])
    return pairs.where(F.when(F.col("key_a") == F.col("key_b"), F.col("_x") < F.col("_y")).otherwise(F.col("_x") != F.col("_y"))) \
        .select(group, F.least("_x", "_y").alias("key_a"), F.greatest("_x", "_y").alias("key_b"), "jaccard")


def _hashed(tokens: Column) -> Column:
    return F.struct(F.xxhash64(F.lit(1), tokens).alias("a"), F.xxhash64(F.lit(2), tokens).alias("b"))


def _one_token_apart(sets: DataFrame, group: str, num: int, den: int) -> DataFrame:
    """The similar pairs of which one set has one token more than the other."""
    k = F.size("_t")
    less = sets.where((den - num) * k >= den).select(
        group, F.col("_set").alias("key_b"), ((k - 1) / k).alias("jaccard"), F.explode(F.transform("_t", lambda w: _hashed(F.array_remove("_t", w)))).alias("key_a"))
    return less.join(sets.select(group, F.col("_set").alias("key_a")), [group, "key_a"]).select(group, "key_a", "key_b", "jaccard")


def _further_apart(sets: DataFrame, group: str, key: str, num: int, den: int) -> DataFrame:
    """The similar pairs whose sets differ in two tokens or more."""
    exploded = sets.select(group, key, F.explode("_t").alias("_tok"))
    freq = exploded.groupBy(group, "_tok").agg(F.count(F.lit(1)).alias("_f"))
    ordered = exploded.join(freq, [group, "_tok"]).groupBy(group, key).agg(
        F.array_sort(F.collect_list(F.struct("_f", "_tok"))).alias("_o"))
    k = F.size("_o")
    prefix_len = k - F.floor((F.lit(num) * k + F.lit(den - 1)) / F.lit(den)).cast("int") + 1
    ready = ordered.select(group, key, F.transform("_o", lambda s: s["_tok"]).alias("_t"), k.alias("_k"),
                           prefix_len.alias("_p"))
    probes = ready.select(group, key, "_t", "_k", F.explode(F.slice("_t", 1, F.col("_p"))).alias("_tok"))
    # The smaller set looks for partners of each size that it can match, so sets of other sizes never meet.
    a = probes.select(group, "_tok", F.explode(F.sequence(F.col("_k"), F.floor(F.col("_k") * den / num).cast("int"))).alias("_size"),
                      F.col(key).alias("key_a"), F.col("_t").alias("t_a"))
    b = probes.select(group, "_tok", F.col("_k").alias("_size"), F.col(key).alias("key_b"), F.col("_t").alias("t_b"))
    both = F.array_intersect("t_a", "t_b")
    inter, union = F.size(both), F.size("t_a") + F.size("t_b") - F.size(both)
    # A pair may meet at several tokens; it counts at the first that both hold.
    found = a.join(b, [group, "_tok", "_size"]) \
        .where(((F.size("t_a") < F.size("t_b")) | (F.col("key_a") < F.col("key_b"))) & (F.col("key_a") != F.col("key_b"))) \
        .where((F.lit(den) * inter >= F.lit(num) * union) & (union - inter >= 2) & (F.get(both, F.lit(0)) == F.col("_tok")))
    return found.select(group, F.least("key_a", "key_b").alias("key_a"), F.greatest("key_a", "key_b").alias("key_b"), (inter / union).alias("jaccard"))
