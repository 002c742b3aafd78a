"""URL filtering by pattern rules, indexed by their rarest literal token.

A rule names a host and the start of a path, such as ``example.com/en/``. It fits that host and all its
subdomains where the path starts with the rule's; ``*`` stands for any run of characters in either part.
Of the rules that fit, the longest decides, then the first by text. Where none fits, the verdict is
``DEFAULT_VERDICT``.

Trying every rule on every URL would cost their product. Each rule is therefore filed under one token
that all URLs it fits must contain, the one that the fewest URLs hold. A URL fetches the rules filed
under its own tokens, and only those run as regular expressions. All of it runs on distinct URLs, in
built-in Spark functions.

URLs that are null or lack ``://`` have an empty host and path. Repeated and null rows keep their own
result rows; rules without a host fit every host, and rules that are null or repeated change nothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.lake import table_path
from orderlake.llm.tables import small_side, stored

DEFAULT_VERDICT = "allow"
# Filed under this, rules without a whole literal token are tried on every URL.
ANY = ""

# (host, start of the path, verdict)
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A to Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, a hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(text: Column) -> Column:
    """The distinct runs of letters and digits of a text."""
    return F.array_distinct(F.filter(F.split(text, "[^A-Za-z0-9]+"), lambda t: t != ""))


def whole_tokens(host: Column, path: Column) -> Column:
    """Tokens that every URL fitting a rule contains whole.

    The path may go on where the rule's ends, and a star may lengthen its neighbours, so the letters
    and digits next to either are no whole token.
    """
    open_ended = F.concat(host, F.lit("/"), path, F.lit("*"))
    return tokens(F.regexp_replace(open_ended, r"[A-Za-z0-9]*\*[A-Za-z0-9]*", "/"))


def pattern_of(host: Column, path: Column) -> Column:
    """The regular expression of a rule, to be found at the start of a URL's host and path."""

    def literal(text: Column, star: str) -> Column:
        escaped = F.regexp_replace(text, r"([^A-Za-z0-9*/])", r"\\$1")
        return F.replace(escaped, F.lit("*"), F.lit(star))

    hosts = F.when(host == "", F.lit("[^/]*")).otherwise(F.concat(F.lit(r"(?:[^/]*\.)?"), literal(host, "[^/]*")))
    return F.concat(F.lit("(?s)^"), hosts, F.lit("(?=/|$)"), literal(path, ".*"))


def rule_index(rules: DataFrame, held: DataFrame) -> DataFrame:
    """Rules with their ``pattern``, each filed under its rarest ``token`` among the URLs' tokens ``held``."""
    named = rules.select(F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    patterns = stored(
        named.where("verdict IS NOT NULL")
        .distinct()
        .select(
            F.concat("host", "path").alias("rule"), "verdict", pattern_of(F.col("host"), F.col("path")).alias("pattern"),
            whole_tokens(F.col("host"), F.col("path")).alias("whole"),
        )
    )
    literal = patterns.select("rule", "verdict", "pattern", F.explode("whole").alias("token"))
    wanted = stored(literal.select("token").distinct())
    counts = stored(held.join(small_side(wanted), "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("urls")))
    rarest = (
        literal.join(small_side(counts), "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token"))
    )
    return rarest.unionByName(patterns.where(F.size("whole") == 0).select("rule", "verdict", "pattern", F.lit(ANY).alias("token")))


def judged(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """The pages with ``host``, ``path``, the ``rule`` that decides (else null) and the ``verdict``.

    Columns of these names are replaced. ``rules`` has ``host``, ``path`` and ``verdict``.
    """
    urls = stored(
        pages.select(F.col(url).alias("judged_url"))
        .distinct()
        .select("judged_url", F.concat(host_of(F.col("judged_url")), path_of(F.col("judged_url"))).alias("place"))
    )
    held = urls.select("judged_url", "place", F.explode(F.array_append(tokens(F.col("place")), F.lit(ANY))).alias("token"))
    index = stored(rule_index(rules, held))
    order = F.struct(F.length("rule").alias("length"), (-F.length("pattern")).alias("plain"), "rule", "verdict")
    decided = stored(
        held.join(small_side(index), "token")
        .where(F.regexp_like("place", F.col("pattern")))
        .groupBy("judged_url")
        .agg(F.max_by(F.struct("rule", "verdict"), order).alias("decision"))
    )
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    rows = pages.select(F.struct(*kept).alias("page"), F.col(url).alias("judged_url"))
    return rows.join(small_side(decided), "judged_url", "left").select(
        "page.*",
        host_of(F.col("judged_url")).alias("host"),
        path_of(F.col("judged_url")).alias("path"),
        F.col("decision.rule").alias("rule"),
        F.coalesce("decision.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every page's URL and the rule behind it."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judged(pages, rules).drop("url")
