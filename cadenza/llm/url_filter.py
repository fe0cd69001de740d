"""Judge page addresses by listed rules, and by rules mined from what the list covers.

Addresses that a listed rule covers are labelled examples. Frequent combinations
of their tokens (FP-growth) that point to one verdict with enough support and
confidence become mined rules, which judge the addresses no listed rule covers.
An address that no rule of either kind covers is allowed.

A NULL address or one without ``://`` has an empty host and path. Everything is
DataFrame work: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, path): holds for the host and its subdomains where the path starts so.
LISTED_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: An address has at most one token of each of these places, so it supports at most
#: 2 ** 8 combinations, and no more than 2 ** 8 / min_support combinations are frequent.
PLACES = ("tld", "site", "host", "dir", "subdir", "ending", "query", "scheme")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) after the first ``://`` and path up to ``?`` or ``#``; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    parts = r"^([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(rest, parts, 1), UPPER, LOWER), F.regexp_extract(rest, parts, 2)


def listed_rule(host: Column, path: Column, rules=LISTED_RULES) -> tuple[Column, Column]:
    """Text and verdict of the longest listed rule that fits, else NULL."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        text = F.when(fits, rule_host + rule_path).otherwise(text)
        verdict = F.when(fits, says).otherwise(verdict)
    return text, verdict


def url_tokens(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """The address's token of each place, NULL where it has none."""
    part = lambda name, text, pattern: F.when(
        text.rlike(pattern), F.concat(F.lit(f"{name}="), F.regexp_extract(text, pattern, 1))
    )
    return {
        "tld": part("tld", host, r"\.([^.]+)$"),
        "site": part("site", host, r"([^.]+\.[^.]+)$"),
        "host": part("host", host, r"^(.+)$"),
        "dir": part("dir", path, r"^/([^/]+)/"),
        "subdir": part("subdir", path, r"^/[^/]+/([^/]+)/."),
        "ending": part("ending", path, r"\.([A-Za-z0-9]{1,8})$"),
        "query": part("query", url, r"\?([^=&#]+)="),
        "scheme": part("scheme", url, r"^([A-Za-z][A-Za-z0-9+.-]*)://"),
    }


def mine_rules(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8, min_rows: int = 10) -> DataFrame:
    """Token combinations that point to one verdict.

    ``labelled`` has ``tokens`` (array of text) and ``verdict``. Returns ``items``,
    ``verdict``, ``confidence`` and ``support``, each backed by ``min_rows`` examples at
    least. A combination is left out if one of its single tokens already points to the
    same verdict at least as surely.
    """
    marked = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict="), "verdict"))).alias("items"))
    support = min(1.0, max(min_support, min_rows / max(1, marked.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(marked)
    outcome = F.col("consequent")[0]
    rules = model.associationRules.where(outcome.startswith("verdict=")).select(
        F.sort_array("antecedent").alias("items"),
        F.substr(outcome, F.lit(len("verdict=") + 1)).alias("verdict"),
        "confidence",
        "support",
    )
    single = rules.where(F.size("items") == 1).select(
        F.col("items")[0].alias("token"), F.col("verdict").alias("says"), F.col("confidence").alias("sure")
    )
    implied = (
        rules.where(F.size("items") > 1)
        .select("items", "verdict", "confidence", F.explode("items").alias("token"))
        .join(single, "token")
        .where((F.col("verdict") == F.col("says")) & (F.col("sure") >= F.col("confidence")))
        .select("items", "verdict")
    )
    return rules.join(implied, ["items", "verdict"], "left_anti")


def rule_index(rules: DataFrame) -> DataFrame:
    """Inverted index: ``token`` and the ``rules`` filed under it, each rule under its last token."""
    return (
        rules.select(
            F.element_at("items", -1).alias("token"),
            F.struct("confidence", "support", "verdict", F.array_join("items", " ").alias("name"), "items").alias("rule"),
        )
        .groupBy("token")
        .agg(F.collect_list("rule").alias("rules"))
    )


def judge_urls(pages: DataFrame, url_col: str = "url", listed=LISTED_RULES, min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` to every page.

    The surest mined rule wins, then the more frequent one, then ``block``, then
    the later name. Columns of ``pages`` with these names are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    added = ("host", "path", "rule", "verdict", "mined_rule")
    source = pages.select(*[c for c in pages.columns if c not in added or c == url_col], F.struct(host.alias("host"), path.alias("path")).alias("_url"))
    rule, verdict = listed_rule(F.col("_url.host"), F.col("_url.path"), listed)
    tokens = url_tokens(F.col(url_col), F.col("_url.host"), F.col("_url.path"))
    judged = source.select("*", rule.alias("_rule"), verdict.alias("_verdict"), *[t.alias(f"_{place}") for place, t in tokens.items()])
    places = [f"_{place}" for place in PLACES]
    labelled = judged.where(F.col("_verdict").isNotNull()).select(F.array_compact(F.array(*places)).alias("tokens"), F.col("_verdict").alias("verdict"))
    index = rule_index(mine_rules(labelled, min_support, min_confidence))
    # The index holds at most 2 ** len(PLACES) / min_support rules, whatever the number of pages.
    for place in places:
        filed = index.select(F.col("token").alias(place), F.col("rules").alias(f"{place}_rules"))
        judged = judged.join(F.broadcast(filed), place, "left")
    nothing = F.array().cast("array<struct<confidence:double,support:double,verdict:string,name:string,items:array<string>>>")
    filed = F.concat(*[F.coalesce(F.col(f"{place}_rules"), nothing) for place in places])
    held = F.array_compact(F.array(*places))
    fitting = F.filter(filed, lambda r: F.size(F.array_except(r["items"], held)) == 0)
    best = F.array_max(F.transform(fitting, lambda r: F.struct(r["confidence"], r["support"], r["verdict"], r["name"])))
    return judged.withColumn("_best", best).select(
        *[c for c in source.columns if c != "_url"],
        F.col("_url.host").alias("host"),
        F.col("_url.path").alias("path"),
        F.col("_rule").alias("rule"),
        F.coalesce("_verdict", "_best.verdict", F.lit("allow")).alias("verdict"),
        F.when(F.col("_verdict").isNull(), F.col("_best.name")).alias("mined_rule"),
    )


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "mined_rule")
