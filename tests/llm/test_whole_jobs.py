"""The corpus pipeline from end to end, mixes of many shards, and empty tables. All sizes and texts are made up for the tests."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from gigtable.llm import chat, contamination, main_text, mixing, near_duplicates, quality, repeated_passages, url_rules


def plain_targets(sizes, weights, share, passes):
    """Targets by handing out again, as often as needed, what the sources at their limit can't take."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free = {}, set(names)
    while free:
        left = share * sum(sizes.values()) - sum(target.values())
        given = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if given[s] > passes * sizes[s]}
        if not above:
            return target | given
        target |= {s: passes * sizes[s] for s in above}
        free -= above
    return target


def test_targets_match_repeated_sharing(spark):
    rng = random.Random(1)
    for n in (1, 2, 5, 9):
        sizes = {f"s{i}": rng.choice([0, 3, 50, 1000, 7000]) for i in range(n)} | {None: 40}
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r["source"]: r["target"] for r in mixing.source_targets(df, (5, 2, 1), 1.5, 2).collect()}
        assert got == pytest.approx(plain_targets(sizes, (5, 2, 1), 1.5, 2))


def test_many_shards_meet_the_targets(spark):
    rng = random.Random(2)
    docs = [(i, " ".join(["word"] * rng.randrange(1, 60)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(1500)]
    rows = mixing.mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"), shard_words=2000).collect()
    taken, target = defaultdict(int), {r["source"]: r["target"] for r in rows}
    for r in rows:
        taken[r["source"]] += r["taken"]
    assert len(rows) == len(docs) and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    assert all(taken[s] == pytest.approx(target[s], rel=0.01) for s in target)


def test_pipeline_keeps_its_promises(spark, small):
    docs, items = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "benchmark"))
    mix = corpus_pipeline.run(spark, small).cache()
    assert set(docs.columns) <= set(mix.columns) and mix.count() > 0
    assert mix.select("doc_id").exceptAll(mix.select("doc_id").distinct()).count() <= mix.where("pass > 1").count()
    assert mix.join(docs, "doc_id", "left_anti").count() == 0
    kept = docs.join(mix, "doc_id", "left_semi")
    assert contamination.find_contamination(kept.select("doc_id", "text"), items).where("contaminated").count() == 0
    assert near_duplicates.near_duplicates(kept.select("doc_id", "text")).where("row_key != first").count() == 0


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "verdict string, rule string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for result in (mixing.mix_sources(docs), url_rules.judge_urls(pages, rules), repeated_passages.remove_repeats(docs),
                   quality.quality_verdicts(docs, docs.select("doc_id")), chat.conversation_digests(turns), main_text.extract_main_text(pages)):
        assert result.count() == 0
