"""Corpus operators against brute-force versions, round trips and held-out accuracy, odd rows included.

All texts, personal data and chat turns built here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from gigtable.llm import (chat, contamination, corpus_stages, language, main_text, mixing, near_duplicates, personal_data, quality,
                          repeated_passages, url_rules)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOC = "doc_id long, text string, lang string, source string, n_chars long"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def docs(spark, odd):
    """The odd documents, with a null text, an empty one, a very long word and repeated rows."""
    more = [(None, "no id here", "en", None, 0), (-1, None, None, None, None), (-2, "", "en", "x", 0), (-3, "a" * 50_000, "en", "x", 1),
            (-4, "same row twice", "en", "x", 1), (-4, "same row twice", "en", "x", 1)]
    return spark.read.parquet(f"{odd}/documents.parquet").limit(400).unionByName(spark.createDataFrame(more, DOC)).persist()


def test_url_verdicts_match_sql(spark, odd):
    con = duckdb.connect()
    con.execute(f"create view pages as select * from '{odd}/pages.parquet'")
    want = sorted(map(repr, con.execute(url_rules.PAGE_URL_VERDICTS_SQL).fetchall()))
    assert sorted(repr(tuple(r)) for r in url_rules.page_url_verdicts(spark, odd).collect()) == want


def test_longest_rule_wins_and_odd_urls_pass(spark):
    urls = ["http://Www.Example.com/en/a?x#y", "http://example.com/en", "x://a.example.com/en/", None, "none", "http://a.net/es/", "http://badexample.com/en/"]
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "verdict string, rule string")
    got = url_rules.judge_urls(spark.createDataFrame([(u, "clash") for u in urls], "url string, Host string"), rules)
    assert {r["url"]: r["rule"] for r in got.collect()} == dict(zip(urls, [
        "www.example.com/en/", "com/", "example.com/en/", None, None, "net/es/", "com/"], strict=True))


def test_conversations_read_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<|im_end|><\\|im_sep|>", None, "", "<\\\\s> [\\INST]", "<|im_next|>\n"]
    turns = [(1, i, role, t) for i, (role, t) in enumerate(zip(["user", "assistant", "assistant", None, "user", "user"], texts, strict=True))]
    got = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")) \
        .select("*", chat.read_turns(F.col("formatted")).alias("back"), chat.loss_text(F.col("segments")).alias("loss")).first()
    assert [tuple(t) for t in got["back"]] == [(r or "", t or "") for _, _, r, t in turns]
    assert got["loss"] == texts[1]
    assert "".join(s["text"] for s in got["segments"]) == got["formatted"]


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
    assert len(rows) == docs.count()
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 24 and target[s] <= 2 * size[s] + 1e-6 for s in target)


def test_apportion_gives_the_highest_quotients(spark):
    votes = [53, 24, 23, 7, 7, 1]
    df = spark.createDataFrame([(0, i, v, 17) for i, v in enumerate(votes)], "g int, party int, votes int, seats int")
    best = sorted(((-v / (2 * k - 1), i) for i, v in enumerate(votes) for k in range(1, 30)))[:17]
    got = {r["party"]: r["quota"] for r in mixing.apportion(df, ["g"], "party", "votes", "seats").collect()}
    assert {i: n for i, n in got.items() if n} == Counter(i for _, i in best)


def test_personal_data_spans(spark):
    text = "😀 mail jo.doe@example.org, 10.0.0.1 or 999.1.1.1, 4111 1111 1111 1111 and 4111 1111 1111 1112, +44 20 7946 0958; jo (at) corp (dot) com"
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(df).withColumn("clean", personal_data.redact(F.col("text"), F.col("spans"))).collect()}
    values = [(s["kind"], text[s["start"]:s["end"]]) for s in rows[1]["spans"] if s["base"]]
    assert values == [("email", "jo.doe@example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958")]
    assert "example.org" not in rows[1]["clean"] and "999.1.1.1" in rows[1]["clean"]
    assert rows[2]["spans"] == rows[3]["spans"] == [] and rows[2]["clean"] is None


def plain_base_spans(text):
    """Base spans as (kind, start, end), by plain regular expressions."""
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    number = lambda v: re.sub("[^0-9]", "", v)
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(number(v)) <= 19 and luhn(number(v))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(number(v)) <= 15)}
    return [(k, m.start(), m.end()) for k, (p, fits) in rules.items() for m in re.finditer(p, text) if fits(m.group())]


def plain_redaction(text, spans):
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def test_spans_of_random_texts_match_plain_patterns(spark):
    # Made-up texts of pieces that look like personal data, run together at random; one has thousands of spans.
    rng = random.Random(5)
    pieces = ["a.b@c-d.org", "10.0.0.1", "999.1.2.3", "4111 1111 1111 1111", "+44 20 7946 0958", "555-123-4567", "1.2.3.4.5.6.7.8", "@", ".", " ", "😀é", "jo (at) corp (dot) com", "7", "x"]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " ", "\n"]) for _ in range(n)) for n in [5] * 200 + [600] * 5]
    texts.append(" ".join(f"é 10.{i % 256}.{i // 256}.7" for i in range(50_000)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(df).withColumn("clean", personal_data.redact(F.col("text"), F.col("spans")))
    for r in found.collect():
        spans = [(s["kind"], s["start"], s["end"], s["base"]) for s in r["spans"]]
        base = [s[:3] for s in spans if s[3]]
        assert base == plain_base_spans(r["text"])
        assert all(r["text"][s["start"]:s["end"]] == s["value"] for s in r["spans"])
        assert not any(b[1] < s[2] and s[1] < b[2] for s in spans if not s[3] for b in base)
        assert r["clean"] == plain_redaction(r["text"], [s[:3] for s in spans])


def test_near_duplicates_match_all_pairs(docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    sets = []
    for _, t in rows:
        w = words(t)
        n = min(5, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else None)
    links = [sum(1 for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b) - 1e-9) for i, a in enumerate(sets)]
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((str(r["doc_id"]), r["n_links"]) for r in got) == sorted((str(d), n) for (d, _), n in zip(rows, links, strict=True))


def test_contamination_matches_a_scan(spark, docs, odd):
    items = spark.read.parquet(f"{odd}/benchmark.parquet").unionByName(
        spark.createDataFrame([(900, "Same ROW"), (901, None), (902, "")], "item_id long, text string"))
    windows = defaultdict(set)
    for r in items.collect():
        w = words(r["text"])
        for i in range(max(len(w) - 10, 0) + 1 if w else 0):
            windows[tuple(w[i:i + 10])].add(str(r["item_id"]))

    def scan(text):
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if owners := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= owners
        return len(w), len(hit), sorted(found)

    got = contamination.find_contamination(docs.select("doc_id", "text"), items).collect()
    want = sorted((str(r["doc_id"]), *scan(r["text"])) for r in docs.collect())
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in got) == want


def test_text_statistics(docs):
    def count(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs, hit = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7)), set()
        for i in range(len(w) - 7):
            if runs[tuple(w[i:i + 8])] > 1:
                hit |= set(range(i, i + 8))
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit)

    got = quality.quality_verdicts(docs, docs.limit(0)).collect()
    assert sorted((str(r["doc_id"]), *(r[c] for c in quality.STATISTICS)) for r in got) == sorted((str(r["doc_id"]), *count(r["text"])) for r in docs.collect())


def test_quality_keeps_trusted_and_drops_junk(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = quality.document_quality(spark, d).where("not base_failed").join(spark.read.parquet(f"{d}/labels.parquet"), "doc_id").collect()
    kept = lambda q: [r["kept"] for r in rows if r["quality"] == q]
    assert sum(kept(1)) >= 0.98 * len(kept(1)) and sum(kept(0)) <= 0.3 * len(kept(0))


def test_every_trusted_document_counts(spark):
    # Made-up words; a tenth or so of many trusted documents, those with the highest hashes, have their own.
    kind = F.when(F.col("id") >= 12_000, "c").when(F.xxhash64("id") > int(0.7 * 2**63), "b").otherwise("a")
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *(F.concat(kind, F.lit(str(i))) for i in range(25))).alias("text"))
    got = quality.quality_verdicts(docs, docs.where("doc_id < 12000")).join(docs, "doc_id").groupBy(F.left("text", F.lit(1)).alias("kind"), "kept").count()
    assert {(r["kind"], r["kept"]) for r in got.collect()} == {("a", True), ("b", True), ("c", False)}


def test_languages_held_out(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = language.document_languages(spark, d).join(spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.98 * len(rows)


def test_text_without_letters_has_no_language(spark):
    train = spark.createDataFrame([(i, t, g) for i in range(20) for t, g in [("the cat and the dog", "en"), ("der hund und die katze", "de")]], "doc_id long, text string, lang string")
    model = language.train_language_model(train)
    got = language.identify_languages(spark.createDataFrame([(1, None), (2, "123 !"), (3, "und die katze")], "doc_id long, text string"), model)
    assert [(r["lang_pred"], r["rejected"]) for r in got.orderBy("doc_id").collect()] == [("und", True), ("und", True), ("de", False)]


def test_site_templates_go_and_copied_articles_stay(spark):
    # Made-up pages of one site: the box recurs on different pages, the copied text only with its whole page.
    page = lambda body: f"<html><nav>menu</nav><div>Follow&nbsp;us</div><div><p>{body} &amp; more<br>text</div><footer>f</footer>"
    rows = [(i, "http://a.example/x", page(f"story {i}")) for i in range(30)] + [(100 + i, "http://a.example/x", page("copied")) for i in range(30)]
    rows += [(200, None, None), (201, "http://b.example/", "")]
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "story 3 & more text" and got[110] == "copied & more text" and got[200] == got[201] == ""


def test_templates_on_a_small_share_of_a_host_go(spark):
    # Made-up pages of one site; 12 of 300 hold the same notice.
    rows = [(i, f"http://a.example/{i}", f"<body>{'<div>Closed on Monday</div>' * (i < 12)}<p>story {i}") for i in range(300)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"story {i}" for i in range(300)}


@pytest.mark.parametrize("html, want", [
    ('<div class="content no-sidebar"><p>The story.</div>', "The story."),
    ('<article class="post comment-open"><p>The story.</article>', "The story."),
    ('<h2 id="related-work">Related work</h2><p>The story.', "Related work\nThe story."),
    ('<body><form action="/"><nav>menu</nav><h1>Title</h1><p>The story.</form></body>', "Title\nThe story."),
    ('<div class="widget"><main>Short.</main></div><div class="site-footer">Imprint and much more</div>', "Short."),
    ('<div class="cookie-notice">We use cookies, and say so at length.</div><p>The story.<form>Your name</form>', "The story."),
    # Broken attributes: an apostrophe in a plain value, a doubled quote, a quote never closed; and a formula.
    ("<p title=don't>The story. It's good.</p><p>More.", "The story. It's good.\nMore."),
    ('<p class="a"">The story.', "The story."),
    ('<p class="a>The story.', "The story."),
    ('<p title="1 > 0" data-x=\'class="ad"\'>The story.', "The story."),
    ("<p>Let <math><semantics><mi>x</mi><annotation>\\x</annotation></semantics></math> be 1.", "Let x be 1."),
])
def test_frames_around_the_story_stay(html, want):
    # Made-up pages whose story stands in elements named or used like side matter.
    assert main_text.read_page(html).text() == want


@pytest.mark.parametrize("tag", ["main", "div"])
def test_teaser_articles_do_not_replace_the_story(tag):
    # Made-up page: the story stands in no article, teasers of others do.
    teasers = "".join(f'<article class="card"><a href="/{i}">Other story {i}</a><p>Read on</article>' for i in range(9))
    text = main_text.read_page(f"<{tag}><p>The story itself, longer than each teaser.</{tag}>{teasers}").text()
    assert text.startswith("The story itself") and ("Other" in text) == (tag == "div")
    assert main_text.read_page("<p>Imprint<article><p>The story itself.</article>").text() == "The story itself."


#: Names that the operators use themselves, on columns they must carry along.
CLASHES = ["score", "shard", "part", "cut", "full", "_key", "_spans", "key", "spans", "others", "Rejected", "source_no"]


def test_stages_keep_columns_and_empty_tables(spark, docs, odd):
    items = spark.read.parquet(f"{odd}/benchmark.parquet")
    mark = F.concat(F.col("doc_id").cast("string"), F.lit("!"))
    more = docs.withColumns({c: mark for c in CLASHES})
    stages = [corpus_stages.known_languages, corpus_stages.one_of_each, lambda d: corpus_stages.without_benchmark(d, items), corpus_stages.redacted]
    for stage in [*stages, corpus_stages.training_mix]:
        assert stage(docs.limit(0)).count() == 0
        kept = stage(more)
        assert kept.columns[:len(more.columns)] == more.columns and (stage is corpus_stages.training_mix or kept.columns == more.columns)
        assert kept.count() > 0 and kept.where(F.concat_ws(",", *CLASHES) != F.concat_ws(",", *[mark] * len(CLASHES))).count() == 0
    kept = corpus_stages.one_of_each(docs)
    assert kept.where("doc_id = -4").count() == 1 and kept.where("doc_id = -1").count() == 1


@pytest.mark.parametrize("frequent", [repeated_passages.FREQUENT, 1])
def test_repeated_passages_match_a_scan(docs, spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    monkeypatch.setattr(repeated_passages, "LOOKED_AT", 1 / 16 if frequent > 1 else 0.5)
    # Texts that repeat themselves, each other, and only just too little (made up).
    more = [(-10, "abc " * 60), (-9, "xy" + "abc " * 30), (-8, "0123456789" * 9 + "abcdefghi"), (-7, "0123456789" * 9 + "abcdefghi")]
    rows = docs.where("doc_id is not null").select("doc_id", "text").distinct().unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    seen, want = set(), []
    for doc_id, text in sorted((tuple(r) for r in rows.collect()), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        want.append((doc_id, sum(gone), bytes(x for x, g in zip(data, gone, strict=True) if not g)))
    got = repeated_passages.remove_repeats(rows).collect()
    assert sorted((r["doc_id"], r["n_removed"], bytes(r["kept"])) for r in got) == want


def test_no_task_gathers_a_passage_of_many_texts(spark, monkeypatch):
    # Made-up texts that all hold one passage.
    passage = "".join(hashlib.sha256(bytes([i])).hexdigest() for i in range(4))
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.sha2(F.col("id").cast("string"), 256), F.lit(passage)).alias("text"))
    sizes, judge = spark.sparkContext.accumulator(0), repeated_passages.surroundings
    monkeypatch.setattr(repeated_passages, "surroundings", lambda d: judge(d).withColumn("start", F.udf(lambda x: sizes.add(1) or x, "long")("start")))
    removed = {r["doc_id"]: r["n_removed"] for r in repeated_passages.remove_repeats(rows).select("doc_id", "n_removed").collect()}
    assert removed.pop(0) == 0 and len(removed) == 2999 and min(removed.values()) >= len(passage)
    assert sizes.value < 3000
