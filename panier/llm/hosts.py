"""Allow or block urls by rules and, where no rule fits, by the reputation of their host.

Reputation is an empirical-Bayes estimate: the share of bad pages of a host is
shrunk towards that of its registered domain, which is shrunk towards that of
its suffix, which is shrunk towards the overall share. How strongly, each level
learns from how much its members differ. A host is blocked only if even the
lower bound of its bad share is high, so a host with little evidence is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panier.llm.tables import read_table
from panier.session import materialize

#: (host, path start, verdict)
DEFAULT_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null.

    A rule fits its host and all subdomains of it, if the path starts with the rule's.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), -len(r[0])))
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _strength(children: DataFrame) -> float:
    """Prior strength (in pages) by the method of moments: small if the members of a level differ a lot.

    ``children`` has ``n``, ``bad`` and the mean of each member's parent. One row comes back.
    """
    m = F.col("parent_mean")
    row = children.agg(F.sum((F.col("bad") - F.col("n") * m) ** 2 / (m * (1 - m))).alias("spread"),
                       F.sum("n").alias("n"), F.sum(F.col("n") * (F.col("n") - 1)).alias("pairs")).first()
    if not row.pairs:
        return 1.0
    correlation = min(max((row.spread - row.n) / row.pairs, 0.01), 0.9)
    return 1 / correlation - 1


def host_reputation(outcomes: DataFrame, bound_z: float = 1.64) -> DataFrame:
    """Bad share of every host, with the lower bound of its posterior.

    ``outcomes`` has one row per page: ``host`` and ``bad`` (1, 0 or null where
    the outcome is unknown). Hosts without a known outcome get what their domain
    and suffix say; null hosts count as the empty host. Returns (host, n, bad,
    bad_share, lower_bound), one row per host.
    """
    labels = F.split("host", r"\.")
    hosts = materialize(
        outcomes.groupBy(F.coalesce("host", F.lit("")).alias("host"))
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), "."))
        .withColumn("suffix", F.element_at(labels, -1)))
    total = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).first()
    parent_mean, parent_var = F.col("parent_mean"), F.col("parent_var")
    level = hosts.select("*", F.lit((total.bad + 0.5) / (total.n + 1)).alias("parent_mean"), F.lit(0.0).alias("parent_var"))
    for name in ("suffix", "domain", "host"):
        members = materialize(level.groupBy(name, "parent_mean", "parent_var")
                              .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
        k = _strength(members)
        mean = (F.col("bad") + k * parent_mean) / (F.col("n") + k)
        # The posterior of the level itself, and what is unsure about the parent to the degree that it is relied on.
        var = F.col("mean") * (1 - F.col("mean")) / (F.col("n") + k + 1) + (k / (F.col("n") + k)) ** 2 * parent_var
        shrunk = members.withColumn("mean", mean).select(name, "n", "bad", "mean", var.alias("var"))
        level = hosts.join(shrunk.select(name, F.col("mean").alias("parent_mean"), F.col("var").alias("parent_var")), name)
    return shrunk.select("host", "n", "bad", F.col("mean").alias("bad_share"),
                         F.greatest(F.col("mean") - bound_z * F.sqrt("var"), F.lit(0.0)).alias("lower_bound"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, max_bad_share: float = 0.5,
               url_col: str = "url", bad: Column | None = None) -> DataFrame:
    """Rows of ``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``lower_bound``.

    The longest fitting rule decides. Elsewhere a page is blocked if the lower
    bound of its host's bad share is above ``max_bad_share``. ``bad`` tells the
    known outcome of a page (1 bad, 0 good, null unknown); without it, no host
    has a reputation and every page that no rule fits is allowed. Verdicts of
    rules are no outcomes: where a suffix has block rules only, they would make
    all of its hosts bad. A url that is null or has no ``://`` has an empty host
    and path. The new columns replace input columns of these names.
    """
    new = ["host", "path", "rule", "verdict", "lower_bound"]
    rules = DEFAULT_RULES if rules is None else rules
    pages = pages.withColumn("__bad", (F.lit(None) if bad is None else bad).cast("int"))
    judged = (pages.withColumn("__url", F.col(url_col)).drop(*new)
              .withColumns({"host": url_host(F.col("__url")), "path": url_path(F.col("__url"))}).drop("__url")
              .withColumn("__rule", matching_rule(F.col("host"), F.col("path"), rules)))
    reputation = materialize(host_reputation(judged.select("host", F.col("__bad").alias("bad"))).select("host", "lower_bound"))
    verdict = F.when(F.col("lower_bound") > max_bad_share, "block").otherwise("allow")
    kept = [c for c in pages.columns if c not in new and c != "__bad"]
    return judged.join(reputation, "host").select(
        *kept, "host", "path", F.col("__rule.rule").alias("rule"),
        F.coalesce("__rule.verdict", verdict).alias("verdict"), "lower_bound")


def labelled_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``pages`` with ``bad``: 1 if the page's document is labelled toxic or of low quality, 0 if neither, null without a label.

    Of several labels of one document, a bad one decides.
    The number at the end of a url's path is the id of the document that was taken from the page.
    """
    number = F.regexp_extract(url_path(F.col("url")), r"([0-9]+)(?:\.html|/)?\z", 1)
    bad = F.greatest(F.col("toxic") == 1, F.col("quality") == 0).cast("int")
    known = labels.groupBy(F.col("doc_id").alias("__doc")).agg(F.max(bad).alias("bad"))
    return pages.withColumn("__doc", number.try_cast("long")).join(known, "__doc", "left").drop("__doc")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page; hosts have their reputation from the labelled documents."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(labelled_outcomes(pages, read_table(spark, folder, "labels")), bad=F.col("bad")).drop("bad")
