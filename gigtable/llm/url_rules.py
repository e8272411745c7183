"""URL filtering by allow and block rules on hosts and path prefixes.

A rule is written ``host/path`` and fits its host, every subdomain of it, and every path that
starts with the rule's path. Of the rules that fit a URL the longest decides. Like a safe-browsing
list, each URL is expanded into the few (host suffix, folder prefix) expressions that could name a
rule; these meet the rules in an equi-join on a short hash, and the full digest and the rest of the
rule's path are confirmed afterwards. The rules may therefore be many millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigtable.sources.tables import read_table

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Allow and block rules of the page corpus.
PAGE_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """The host and each of its parent domains: ``a.b.c``, ``b.c``, ``c``."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def folder_prefixes(path: Column) -> Column:
    """The path's prefixes that end in a slash, and the empty one: ``''``, ``/``, ``/a/``."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                       lambda i: F.when(i == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))


def rule_table(rules: DataFrame) -> DataFrame:
    """Rules (``verdict``, ``rule``) with the expression that a URL must share to be tested.

    Null rules are left out. A rule listed with both verdicts blocks.
    """
    r = rules.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.max("verdict").alias("verdict"))
    slash = F.instr("rule", "/")
    host = F.when(slash > 0, F.expr("substring(rule, 1, instr(rule, '/') - 1)")).otherwise(F.col("rule"))
    path = F.when(slash > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise(F.lit(""))
    r = r.select("rule", "verdict", lower_ascii(host).alias("rule_host"), path.alias("rule_path"))
    folder = F.regexp_extract("rule_path", "(?s)^(.*/)?", 1)
    digest = F.sha2(F.concat_ws("\n", "rule_host", folder), 256)
    return r.select("rule", "verdict", "rule_host", "rule_path", digest.alias("rule_digest"),
                    F.substring(digest, 1, 8).alias("short"))


def judge_urls(df: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` of each URL.

    Rows keep their number: a null or malformed URL has an empty host and path, fits no rule and
    gets ``default``; so does every URL when there are no rules. Columns of ``df`` that carry one
    of the four names are replaced. Distinct (host, path) pairs are judged once, so a URL repeated
    in a large share of the rows costs one row in the rule join; the join that hands the verdicts
    back is a plain one, whose hot keys adaptive execution splits.
    """
    kept = [c for c in df.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parts = df.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    sites = df.select(url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")).distinct()
    hosts = sites.select("host", "path", F.explode(host_suffixes(F.col("host"))).alias("suffix"))
    tried = hosts.select("host", "path", "suffix", F.explode(folder_prefixes(F.col("path"))).alias("folder"))
    digest = F.sha2(F.concat_ws("\n", "suffix", "folder"), 256)
    tried = tried.select("host", "path", digest.alias("digest"), F.substring(digest, 1, 8).alias("short"))
    fitting = tried.join(rule_table(rules), "short") \
        .where((F.col("digest") == F.col("rule_digest")) & F.expr("startswith(path, rule_path)"))
    rank = F.struct(F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"), "verdict", "rule")
    best = fitting.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
    return parts.join(best, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, host, path, rule and verdict of every page, by ``PAGE_RULES``."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, rule string")
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


#: The same verdicts by testing every rule on every page, in DuckDB.
PAGE_URL_VERDICTS_SQL = r"""
WITH rules(verdict, rule, rule_host, rule_path) AS (VALUES
  ('allow', 'com/', 'com', '/'), ('block', 'example.com/en/', 'example.com', '/en/'),
  ('allow', 'www.example.com/en/', 'www.example.com', '/en/'),
  ('block', 'net/es/', 'net', '/es/'), ('block', 'net/fr/', 'net', '/fr/')),
parts AS (
  SELECT row_number() OVER () AS n, page_id,
    translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''),
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages)
SELECT page_id, host, path, max_by(rule, length(rule)) AS rule,
  coalesce(max_by(verdict, length(rule)), 'allow') AS verdict
FROM parts LEFT JOIN rules
  ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY n, page_id, host, path
"""
