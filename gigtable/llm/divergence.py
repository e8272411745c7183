"""How the sources of each language differ in their words.

Texts that a language holds many times are collapsed to one with its number of copies per source,
and only that one is cut into terms. Sources are then compared on the terms they have: a term that
neither of two sources uses adds the same amount however many there are, so no source is ever laid
out over the whole vocabulary. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from gigtable.sources.tables import materialize, read_table

#: Terms are runs of letters and of everything beyond ASCII; only A-Z are lower-cased. Other bytes become spaces.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b >= 128 else 32 for b in range(256))
MOST_TERMS = 1 << 23  #: occurrences that a task adds up before it sends their counts
SCALE, PRIOR = 1_000_000_000, 5


def distinct_texts(docs: DataFrame) -> DataFrame:
    """(lang, text, copies) for each different text of a language; ``copies`` holds its ``source``s with their number ``n``.

    Copies are counted by a 256-bit digest, and texts combined map-side, so each different text is shuffled
    about once and a text of very many copies gathers nowhere.
    """
    read = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    keyed = read.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = keyed.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    texts = keyed.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def term_counts(texts: DataFrame) -> DataFrame:
    """(lang, term, source, n): occurrences of a term per source; the row of null source has the number of documents that hold it.

    A task adds up the texts it reads, and sends one row per term with all its counts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: defaultdict[str, defaultdict[str | None, Counter[bytes]]] = defaultdict(lambda: defaultdict(Counter))
        read = 0
        for batch in batches:
            for lang, text, copies in zip(*(batch.column(c) for c in ("lang", "text", "copies")), strict=True):
                terms, of_lang, n_docs = text.as_py().encode().translate(TERM_BYTES).split(), totals[lang.as_py()], 0
                for copy in copies.as_py():
                    n_docs += copy["n"]
                    add(of_lang[copy["source"]], terms, copy["n"])
                add(of_lang[None], set(terms), n_docs)
                read += len(terms)
                if read >= MOST_TERMS:
                    yield from packed(totals)
                    totals.clear()
                    read = 0
        yield from packed(totals)

    sums = texts.mapInArrow(count, "lang string, term string, counts array<struct<source:string,n:long>>")
    # Dealt by term, the counts are added up where they arrive.
    return sums.repartition("lang", "term").select("lang", "term", F.inline("counts")).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))


def add(total: Counter[bytes], terms: Iterable[bytes], times: int) -> None:
    if times == 1:
        total.update(terms)
    else:
        total.update({t: n * times for t, n in Counter(terms).items()})


def packed(totals: dict[str, dict[str | None, Counter[bytes]]]) -> Iterator[pa.RecordBatch]:
    """One row per language and term, with its count in each source that has it."""
    for lang, by_source in totals.items():
        terms = list(by_source[None])
        number = {t: i for i, t in enumerate(terms)}
        term = np.concatenate([np.fromiter(map(number.__getitem__, c), np.int64, len(c)) for c in by_source.values()])
        n = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in by_source.values()])
        source = np.repeat(np.arange(len(by_source)), [len(c) for c in by_source.values()])
        order = np.argsort(term, kind="stable")
        counts = pa.StructArray.from_arrays([pa.array(list(by_source), pa.string()).take(pa.array(source[order])), pa.array(n[order])], ["source", "n"])
        ends = np.concatenate(([0], np.cumsum(np.bincount(term, minlength=len(terms)))))
        for i in range(0, len(terms), 1 << 16):
            j = min(i + (1 << 16), len(terms))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * (j - i)), pa.array(terms[i:j], pa.binary()).cast(pa.string()),
                                              pa.ListArray.from_arrays(pa.array(ends[i:j + 1], pa.int32()), counts)], ["lang", "term", "counts"])


def share(n: Column, total: Column, vocabulary: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences, in billionths, rounded down, plus 1."""
    part = (n + PRIOR).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", part, F.greatest(total + PRIOR * vocabulary, F.lit(1)).cast("decimal(20,0)"))


def source_pairs(used: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the summed differences of two sources' shares over all kept terms of their language.

    ``groups`` has every source with its share ``none`` of a term it lacks, and ``n_terms``, the terms it has. Terms of
    neither source count as a number, those of one through the few different shares it has; only terms that both have
    are joined.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"), F.col("n_terms").alias("item_terms"))
    apart = F.abs(F.col("none") - F.col("item_none"))
    neither = groups.join(other, "lang").where("source != item")         .select("lang", "source", "item", (apart * (F.col("vocabulary") - F.col("n_terms") - F.col("item_terms"))).alias("value"))
    alone = used.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("m")).join(other, "lang").where("source != item") \
        .groupBy("lang", "source", "item").agg(F.sum(F.col("m") * F.abs(F.col("p") - F.col("item_none"))).alias("value"))
    theirs = used.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("item_p"), F.col("none").alias("item_none"))
    more = F.abs(F.col("p") - F.col("item_p")) - F.abs(F.col("p") - F.col("item_none")) - F.abs(F.col("item_p") - F.col("none")) + apart
    both = used.join(theirs, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(F.sum(more).alias("value"))
    one_way = alone.unionByName(both)
    other_way = one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return neither.unionByName(one_way).unionByName(other_way).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) on every language and source of ``docs`` (lang, source, text).

    Part ``pair``: how far the source is from each other source ``item`` of the language, over all terms that at
    least ``least_docs`` documents of the language hold. Part ``term``: the ``top`` terms that the source uses more than
    the language as a whole. Values are in billionths; ranks start at 1, ties go to the smaller item. Nulls
    count as empty strings, repeated rows as documents of their own; no rows give no rows.
    """
    counts = materialize(term_counts(distinct_texts(docs)), "term_counts")
    kept = counts.where(F.col("source").isNull() & (F.col("n") >= least_docs)).select("lang", "term")
    used = counts.where("source is not null").join(kept, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("n_terms"))
    groups = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct() \
        .join(totals, ["lang", "source"], "left").join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary")), "lang", "left") \
        .fillna(0, ["total", "n_terms", "vocabulary"])
    groups = materialize(groups.withColumn("none", share(F.lit(0), F.col("total"), F.col("vocabulary"))), "sources")
    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    used = used.withColumn("lang_n", F.sum("n").over(W.partitionBy("lang", "term"))).join(groups, ["lang", "source"]).join(whole, "lang") \
        .select("lang", "source", "term", "none", share(F.col("n"), F.col("total"), F.col("vocabulary")).alias("p"),
                share(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary")).alias("q"))
    used = materialize(used, "term_shares")
    terms = used.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    pairs = source_pairs(used, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms typical of each source, over all documents."""
    return compare_sources(read_table(spark, tables_dir, "documents"))
