"""Which pages to keep by their address.

Fixed rules decide where they fit. Elsewhere a host is judged by what is
known of its pages: the share of good ones among those with a label, shrunk
towards the share of its registered domain, which is shrunk towards that of
its suffix, which is shrunk towards that of all pages. A host is blocked only
if even the upper bound of its share of good pages is low, so a few bad pages
don't condemn a host and an unknown host is judged by its relatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.main_text import extract
from hitlake.llm.tables import read, settled

RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
LEAST_GOOD = 0.5  # share of good pages that a host must be able to have
BOUND = 1.645  # standard deviations: 95 % of the posterior lie below the bound
STRENGTH = (2.0, 200.0)  # least and most labelled pages that a prior weighs


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """verdict and name of the longest rule that fits a host or a domain
    above it and the start of the path; null if none fits."""
    out = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, site, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(site + start).alias("rule"))).otherwise(out)
    return out


def registered(host: Column) -> Column:
    """The last two labels of a host; public suffixes of several labels would
    need their list."""
    return F.substring_index(host, ".", -2)


def shrunk(groups: DataFrame, key: str) -> DataFrame:
    """Posterior mean and weight of each group (n and good pages, prior: its
    parent's mean).

    The prior weighs as many pages as the groups' spread around their parents
    suggests, by the moments of the beta-binomial distribution.
    """
    groups = settled(groups)
    p, n, good = F.col("prior"), F.col("n"), F.col("good")
    # A group's squared distance from its prior is p(1-p)(1 + (n-1)r)/n on
    # average, where r is the correlation between pages of one group.
    spread = groups.filter("n > 1").agg(F.sum(n * (good / n - p) ** 2), F.sum(p * (1 - p)), F.avg(n)).first()
    weight = STRENGTH[0]
    if spread[0]:
        correlation = (spread[0] / spread[1] - 1) / (spread[2] - 1)
        weight = min(max(1 / max(correlation, 1e-6) - 1, STRENGTH[0]), STRENGTH[1])
    return groups.select(key, ((good + weight * p) / (n + weight)).alias("mean"), (n + weight).alias("seen"))


def reputations(hosts: DataFrame) -> DataFrame:
    """hosts (host, n, good: counts of labelled pages, 0 where none has a
    label) with the posterior mean and upper bound of the share of good pages."""
    hosts = settled(hosts.withColumns({"domain": registered(F.col("host")), "suffix": F.substring_index("host", ".", -1)}))
    counts = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    total = hosts.agg(*counts).first()
    share = ((total["good"] or 0) + 1) / ((total["n"] or 0) + 2)
    suffixes = shrunk(hosts.groupBy("suffix").agg(*counts).withColumn("prior", F.lit(share)), "suffix").select("suffix", F.col("mean").alias("prior"))
    domains = shrunk(hosts.groupBy("suffix", "domain").agg(*counts).join(suffixes, "suffix"), "domain").select("domain", F.col("mean").alias("prior"))
    own = shrunk(hosts.join(domains, "domain"), "host")
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("seen") + 1))
    return own.withColumn("upper", F.least(F.col("mean") + BOUND * deviation, F.lit(1.0)))


def judge_pages(pages: DataFrame, outcomes: DataFrame, url: str = "url") -> DataFrame:
    """pages with host, path, rule, verdict and the host's posterior.

    outcomes has a row (host, good: 1 or 0) for each labelled page. A null
    address or one without `://` has an empty host and path, and is judged
    like any other host.
    """
    pages = pages.select(F.struct("*").alias("page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    labelled = outcomes.filter("host is not null and good is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    hosts = pages.select("host").distinct().join(labelled, "host", "left").fillna(0, ["n", "good"])
    fixed = rule_for(F.col("host"), F.col("path"))
    return pages.join(reputations(hosts), "host").select(
        "page",
        "host",
        "path",
        fixed.rule.alias("rule"),
        F.coalesce(fixed.verdict, F.when(F.col("upper") < LEAST_GOOD, "block").otherwise("allow")).alias("verdict"),
        F.col("mean").alias("good_share"),
        F.col("upper").alias("good_share_bound"),
    )


def text_key(text: Column) -> Column:
    """Equal for texts that differ in white space only."""
    return F.xxhash64(F.regexp_replace(text, r"\s+", ""))


def page_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality labels of the pages whose article, below its heading, is a
    labelled document."""
    known = documents.select("doc_id", text_key(F.col("text")).alias("key")).join(labels.filter("quality is not null").select("doc_id", "quality"), "doc_id")
    known = known.groupBy("key").agg(F.max("quality").alias("good"))
    texts = pages.select(host_of(F.col("url")).alias("host"), extract("html").alias("text"))
    texts = texts.select("host", text_key(F.regexp_replace("text", r"^[^\n]*\n", "")).alias("key"))
    return texts.join(known, "key").select("host", "good")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or drop every stored page by its address."""
    pages = read(spark, data_dir, "pages")
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    outcomes = page_outcomes(pages.select("url", "html"), documents, read(spark, data_dir, "labels"))
    judged = judge_pages(pages.select("page_id", "url"), outcomes)
    return judged.select("page.page_id", "host", "path", "rule", "verdict", "good_share", "good_share_bound")
