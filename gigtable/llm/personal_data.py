"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns find the base spans, which always count. Looser patterns propose more. Labelers
(format, gazetteer, context) vote on every span, expectation-maximisation estimates from their
agreement how far each can be trusted, and the resulting soft labels train the classifier that
decides on the looser spans. Everything is Spark expressions; the trained model is a few numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigtable.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
RUN = 256  #: see ``running``
END = (1 << 31) - 1  #: beyond any text
PIECE = 1024  #: characters; long texts are redacted piece by piece

#: Strict patterns. Possessive runs and look-behinds only save retries inside a run that has failed.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Looser forms: spelt-out "(at)" and "(dot)", long IP addresses, other separators, no country code.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9./])(?:[0-9]{4}[./]){3}[0-9]{4}(?![0-9./])",
    "phone": r"(?<![0-9+.-])\(?[2-9][0-9]{2}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
}

#: Known beginnings or endings of genuine values.
GAZETTEER = {
    "email": r"(?i)(?:\.|dot[\])]\x20?)(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl)$",
    "ip": r"^(?!0+\.|127\.|2[3-9]\d\.|24\d\.|25\d\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|35|30|36|38|6)",
    "phone": r"^(?:\+(?:1|2[0-9]|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])|\(?[2-9])",
}

#: Words shortly before a value that speak for it, and those that speak against any.
CUES = {"email": r"(?i)\b(?:e-?mail|mail|contact|write)\b", "ip": r"(?i)\b(?:ip|host|server|address|login)\b",
        "card": r"(?i)\b(?:card|visa|credit|debit|payment)\b", "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|sms)\b"}
COUNTER_CUES = r"(?i)\b(?:version|release|section|isbn|order|invoice|part|serial|model|figure|table)\b"


@dataclass(frozen=True)
class SpanModel:
    """Trained on one corpus: trust of each labeler, and the log-odds of each feature of a span."""

    prior: float
    trust: list[float]
    weights: dict[str, float]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def no_spans() -> Column:
    return F.array().cast("array<struct<kind:string,start:int,end:int,value:string,base:boolean,before:string>>")


def running(values: Column, none: int, step: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values`` (integers, at least one), ``step`` over all before it; ``none`` is what it gives for no values.

    Arrays are copied as they grow, so long ones are worked off in runs of ``RUN``, which keeps the time in proportion.
    """
    def scan(xs: Column, first: Column) -> Column:
        start = F.struct(first.cast("int").alias("now"), F.array().cast("array<int>").alias("past"))
        return F.aggregate(xs, start, lambda acc, x: F.struct(step(acc["now"], x).alias("now"), F.array_append(acc["past"], acc["now"]).alias("past")), lambda acc: acc["past"])

    runs = lambda v: F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / RUN).cast("int")), lambda i: F.slice(v, i * RUN + 1, RUN))
    whole = lambda rs: F.transform(rs, lambda r: F.aggregate(r, F.lit(none), lambda a, x: step(a, x)))
    joined = lambda rs: bound(scan(whole(rs), F.lit(none)), lambda firsts: F.flatten(F.zip_with(rs, firsts, scan)))
    return bound(bound(values, runs), joined)


def may_hold(text: Column, kind: str) -> Column:
    """False only for texts without a span of the kind; most texts are told by plain scans for a sign or a digit."""
    holds = lambda x: F.contains(text, F.lit(x))
    return {"email": holds("@") | holds("at)") | holds("at]"),
            "ip": text.rlike(r"[0-9]\.[0-9]") | (holds(":") & text.rlike("[0-9A-Fa-f]:[0-9A-Fa-f]")),
            "card": text.rlike("[0-9]") & text.rlike(r"[0-9][\x20./-]?[0-9]"),
            "phone": text.rlike("[0-9]") & (holds("+") | text.rlike(r"[0-9][\x20.-][0-9]"))}[kind]


def pattern_spans(text: Column, pattern: str, kind: str, base: bool) -> Column:
    """All leftmost, non-overlapping matches: kind, start, end (code points, end exclusive), value, base, and up to
    30 characters before the value, but none of the match before it."""
    def spans(found: Column, gaps: Column) -> Column:
        sizes = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, v: F.length(g) + F.length(v))

        def span(v: Column, i: Column, starts: Column) -> Column:
            gap = F.get(gaps, i)
            start = F.get(starts, i) + F.length(gap)
            return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(v)).alias("end"), v.alias("value"),
                            F.lit(base).alias("base"), F.right(gap, F.lit(30)).alias("before"))

        return bound(running(sizes, 0, lambda a, b: a + b), lambda starts: F.transform(found, lambda v, i: span(v, i, starts)))

    located = lambda found: F.when(F.size(found) > 0, bound(F.split(text, pattern, -1), lambda gaps: spans(found, gaps))).otherwise(no_spans())
    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of ``number`` (digits only) is right."""
    back = F.reverse(number)

    def part(i: Column) -> Column:
        d = F.substring(back, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(number)), part), F.lit(0), lambda a, b: a + b) % 10 == 0


def well_formed(s: Column) -> Column:
    """Whether the value of a base span has the ranges, lengths and check digit of its kind."""
    n = F.length(digits(s["value"]))
    return F.when(s["kind"] == "ip", F.forall(F.split(s["value"], r"\."), lambda p: p.cast("double") <= 255)) \
        .when(s["kind"] == "card", F.when(n.between(13, 19), passes_luhn(digits(s["value"]))).otherwise(False)) \
        .when(s["kind"] == "phone", n.between(9, 15)).otherwise(True)


def candidate_spans(text: Column) -> Column:
    """Base spans and looser spans, by kind."""
    text = F.coalesce(text, F.lit(""))

    def of(kind: str) -> Column:
        strict = F.filter(pattern_spans(text, BASE[kind], kind, True), well_formed)
        return F.when(may_hold(text, kind), F.concat(strict, pattern_spans(text, LOOSE[kind], kind, False))).otherwise(no_spans())

    return F.concat(*[of(k) for k in KINDS])


def without_overlaps(spans: Column) -> Column:
    """The base spans, and the looser ones that touch no base span."""
    def judged(line: Column) -> Column:
        """``line`` is sorted by start, so only the furthest end before a span and the next start after it matter."""
        ends = running(F.transform(line, lambda s: F.when(s["base"], s["end"]).otherwise(-1)), -1, F.greatest)
        starts = F.reverse(running(F.reverse(F.transform(line, lambda s: F.when(s["base"], s["start"]).otherwise(END))), END, F.least))
        return bound(ends, lambda past: bound(starts, lambda ahead: F.filter(
            line, lambda s, i: s["base"] | ((F.get(past, i) <= s["start"]) & (F.get(ahead, i) >= s["end"])))))

    mixed = F.exists(spans, lambda s: s["base"]) & F.exists(spans, lambda s: ~s["base"])
    return F.when(mixed, bound(F.array_sort(spans, lambda a, b: a["start"] - b["start"]), judged)).otherwise(spans)


def votes(s: Column) -> Column:
    """What format, gazetteer and context say on a span: 1 for, -1 against, 0 nothing."""
    by_kind = lambda patterns, x: F.coalesce(*[F.when(s["kind"] == k, x.rlike(patterns[k])) for k in KINDS])
    return F.array(
        F.when(s["base"], 1).when((s["kind"] == "card") & ~passes_luhn(digits(s["value"])), -1).otherwise(0),
        F.when(by_kind(GAZETTEER, s["value"]), 1).otherwise(-1),
        F.when(by_kind(CUES, s["before"]), 1).when(s["before"].rlike(COUNTER_CUES), -1).otherwise(0)).cast("array<int>")


def features(kind: Column, vote: Column) -> Column:
    """Features of a span: its kind, and each labeler's vote within the kind."""
    each = F.transform(vote, lambda v, i: F.concat_ws(":", kind, i, v))
    return F.array_append(each, F.concat(F.lit("kind:"), kind))


def estimate_trust(patterns: DataFrame, rounds: int = 25) -> DataFrame:
    """One row (prior, trust) from vote patterns (``vote``, ``n``), by expectation-maximisation.

    A labeler that votes is right with its own probability, whatever the truth. Rounds alternate
    between the chance of each pattern to be personal data and those probabilities; each labeler
    starts at 0.8, with the weight of ten votes. There are at most 27 patterns per kind, so one row holds them all.
    """
    all_patterns = patterns.agg(F.collect_list(F.struct("vote", "n")).alias("p"))
    p = F.col("p")
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, b: a + b)

    def chance(acc: Column, vote: Column) -> Column:
        odds = F.zip_with(vote, acc["trust"], lambda v, t: v * F.log(t / (1 - t)))
        return 1 / (1 + F.exp(-(F.log(acc["prior"] / (1 - acc["prior"])) + total(odds))))

    def again(acc: Column, _: Column) -> Column:
        held = F.transform(p, lambda x: x["n"] * chance(acc, x["vote"]))
        prior = (total(held) + 1) / (total(F.transform(p, lambda x: x["n"].cast("double"))) + 2)

        def trust(t: Column, i: Column) -> Column:
            right = total(F.transform(p, lambda x: x["n"] * F.when(F.get(x["vote"], i) == 1, chance(acc, x["vote"]))
                                      .when(F.get(x["vote"], i) == -1, 1 - chance(acc, x["vote"])).otherwise(0.0)))
            voted = total(F.transform(p, lambda x: x["n"] * F.abs(F.get(x["vote"], i)).cast("double")))
            return (right + 8) / (voted + 10)

        return F.struct(prior.alias("prior"), F.transform(acc["trust"], trust).alias("trust"))

    start = F.struct(F.lit(0.5).alias("prior"), F.array(*[F.lit(0.8)] * 3).alias("trust"))
    return all_patterns.select(F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, again).alias("m")).select("m.*")


def train_span_model(docs: DataFrame, text: str = "text") -> SpanModel:
    """Labeler trust and span classifier from all rows of ``docs``.

    Spans are reduced to counts per kind and vote pattern before anything moves, so the driver gets
    at most a few hundred numbers. Without any span the labelers keep their initial trust.
    """
    # The outer form, as Spark puts a filter before a plain explode, which computes the spans once more.
    spans = docs.select(F.explode_outer(candidate_spans(F.col(text))).alias("s")).where("s is not null")
    patterns = spans.select(F.col("s.kind").alias("kind"), votes(F.col("s")).alias("vote")) \
        .groupBy("kind", "vote").agg(F.count(F.lit(1)).alias("n")).collect()
    spark = docs.sparkSession
    table = spark.createDataFrame([tuple(r) for r in patterns], "kind string, vote array<int>, n long")
    m = estimate_trust(table).first()
    odds = F.aggregate(F.zip_with("vote", F.lit(list(m["trust"])), lambda v, t: v * F.log(t / (1 - t))),
                       F.lit(_logit(m["prior"])), lambda a, b: a + b)
    soft = table.withColumn("yes", F.col("n") / (1 + F.exp(-odds))).withColumn("f", F.explode(features(F.col("kind"), F.col("vote"))))
    # Naive Bayes on the soft labels: how far a feature moves the log-odds, with the weight of four average spans.
    seen = soft.groupBy("f").agg(F.sum("yes").alias("yes"), F.sum(F.col("n") - F.col("yes")).alias("no")).collect()
    weights = {r["f"]: _logit((r["yes"] + 4 * m["prior"]) / (r["yes"] + r["no"] + 4)) - _logit(m["prior"]) for r in seen}
    return SpanModel(m["prior"], list(m["trust"]), weights)


def _logit(p: float) -> float:
    return log(p / (1 - p))


def personal_spans(text: Column, model: SpanModel) -> Column:
    """Spans of personal data in ``text``: every base span, and looser ones that the model accepts."""
    weights = F.create_map(*[F.lit(x) for kv in (model.weights or {"": 0.0}).items() for x in kv])

    def accepted(s: Column) -> Column:
        score = F.aggregate(features(s["kind"], votes(s)), F.lit(_logit(model.prior)),
                            lambda a, f: a + F.coalesce(F.try_element_at(weights, f), F.lit(0.0)))
        return s["base"] | (score > 0)

    plain = lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "value", "base")])
    return bound(candidate_spans(text), lambda spans: F.transform(F.filter(without_overlaps(spans), accepted), plain))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """``docs`` with the array ``out`` of spans (kind, start, end, value, base), by kind, then start.

    The model is trained on the same rows first. Null and empty texts have no spans; repeated rows
    count as often as they occur; an existing column ``out`` is replaced; an empty table stays empty.
    """
    model = train_span_model(docs, text)
    spans = docs.withColumn(out, personal_spans(F.col(text), model))
    by_kind = F.concat(*[F.array_sort(of_kind(F.col(out), k), lambda a, b: a["start"] - b["start"]) for k in KINDS])
    return spans.withColumn(out, F.when(F.size(out) > 0, by_kind).otherwise(F.col(out)))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans of different kinds become one, named after the first to start.
    """
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))

    def part(pieces: Column, start: Column, end: Column) -> Column:
        """The characters from ``start`` to ``end``, looked up in the pieces that hold them."""
        first = F.floor(start / PIECE).cast("int")
        held = F.array_join(F.slice(pieces, first + 1, F.floor(end / PIECE).cast("int") - first + 1), "")
        return F.substring(held, start - first * PIECE + 1, F.greatest(end - start, F.lit(0)))

    def clean(pieces: Column, line: Column, past: Column) -> Column:
        marked = F.transform(line, lambda s, i: F.when(s["start"] >= F.get(past, i), F.concat(
            part(pieces, F.get(past, i), s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""))
        return F.concat(F.array_join(marked, ""), part(pieces, F.array_max(line["end"]), F.length(text)))

    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    ends = lambda line: running(line["end"], 0, F.greatest)
    return F.when(F.size(spans) > 0, bound(ordered, lambda line: bound(ends(line), lambda past: bound(cut, lambda pieces: clean(pieces, line, past))))) \
        .otherwise(text)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of spans of each kind, a digest of the base spans, and all spans.

    Spans are written kind:start:end, by kind, then start, and joined by commas. Counts are of all spans.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "spans")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[F.size(of_kind(F.col("spans"), k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["base"])), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
