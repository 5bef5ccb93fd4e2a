"""Which pages to crawl, by host and path rules and a classifier for all other urls. Built from Spark's own functions.

The classifier is a logistic regression on the hashed character n-grams of host and path, trained on a small table of
labelled urls. Its coefficients become one column expression, so that scoring is a plain projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 2048
GRAM_CHARS = (3, 4, 5)
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]

# Hosts made up to show the classifier what to block and what to allow; each comes with every one of the paths.
BLOCKED_HOSTS = """
casino-royal.example.net www.best-casino.example.com online-casino.example.org free-bets-now.example.net
sports-bets.example.com bets24.example.org cheap-pills-shop.example.net pills-online.example.com cheap-meds.example.org
adult-cams.example.net x-adult.example.com adult-video.example.org spam-site.example.net link-farm.example.com
spam-links.example.org ads-click.example.net track-ads.example.com adserver-track.example.org
win-money-fast.example.net free-win.example.com lottery-win.example.org
""".split()
ALLOWED_HOSTS = """
www.history-museum.example.net news.example.com library.example.org blog.gardening.example.net docs.example.com
university.example.org weather.example.net recipes.example.com m.travel.example.org science.example.net
city-council.example.com school.example.org www.therapy-notes.example.net stories.example.com forum.example.org
blog.another.example.net m.thunder.example.com www.tenor.example.org the-other-thing.example.net nation.example.com
thread.example.org blog.stations.example.com thanks.example.net www.father.example.org m.theatre.example.com
monthly.example.net rather.example.com www.earthsh.example.org tension.example.net hearth.example.com
blog.mentions.example.net weatherst.example.org motion.example.com thistle.example.net southern.example.com
""".split()
PATHS = ["", "/", "/en/12", "/fr/825", "/de/310.html", "/es/7/"]
LABELLED = [(f"https://{host}{path}", label) for label, hosts in ((1, BLOCKED_HOSTS), (0, ALLOWED_HOSTS)) for host in hosts for path in PATHS]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path up to a query or fragment. Both are empty without ``://`` or url."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit("")), F.coalesce(path, F.lit(""))


def _slots(host: Column, path: Column) -> Column:
    """The distinct hashed n-grams of a host (its ends marked) and a path, as numbers below ``FEATURES``."""
    found = []
    for part, text in (("host", F.concat(F.lit("^"), host, F.lit("$"))), ("path", path)):
        for n in GRAM_CHARS:
            starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)).otherwise(F.array().cast("array<int>"))
            found.append(F.transform(starts, _hashed_gram(text, part, n)))
    return F.array_distinct(F.concat(*found))


def _hashed_gram(text: Column, part: str, n: int):
    return lambda at: F.pmod(F.xxhash64(F.lit(part), F.substr(text, at, F.lit(n))), F.lit(FEATURES)).cast("int")


@dataclass(frozen=True)
class UrlModel:
    """Weight of every hashed n-gram, and the log-odds of a url without any."""

    weights: list[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        table = F.lit(self.weights)
        odds = F.aggregate(_slots(host, path), F.lit(self.intercept), lambda total, slot: total + F.get(table, slot))
        return 1 / (1 + F.exp(-odds))


def train(labelled: DataFrame) -> UrlModel:
    """Fit the classifier to ``url`` and ``label`` (1: block). The table should stay small: its features are dense."""
    slots = _slots(*host_and_path(F.col("url")))
    row = labelled.select(slots.alias("slots"), F.col("label").cast("double").alias("label"))
    every = F.sequence(F.lit(0), F.lit(FEATURES - 1))
    # A row's n-grams go in as a lambda's argument, which is computed once and not for each feature.
    dense = F.transform(F.array("slots"), lambda own: F.transform(every, lambda i: F.array_contains(own, i).cast("double")))[0]
    fitted = LogisticRegression(regParam=0.002, standardization=False, maxIter=50).fit(row.select("label", array_to_vector(dense).alias("features")))
    return UrlModel([float(w) for w in fitted.coefficients], float(fitted.intercept))


def judge(pages: DataFrame, rules: list[Rule], model: UrlModel, block_from: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` of every row.

    The longest rule that fits decides, and ``rule`` names it; without one ``rule`` is null and the classifier decides.
    Rules are one expression, meant for hundreds of them. A null url has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    named, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        fits = fits & F.col("path").startswith(rule.path)
        named, verdict = F.when(fits, rule.text).otherwise(named), F.when(fits, rule.verdict).otherwise(verdict)
    scored = parts.select("*", named.alias("rule"), verdict.alias("ruled"), model.block_probability(F.col("host"), F.col("path")).alias("block_probability"))
    learned = F.when(F.col("block_probability") >= block_from, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "block_probability")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every page's url."""
    model = train(spark.createDataFrame(LABELLED, "url string, label int"))
    return judge(spark.read.parquet(f"{tables_dir}/pages.parquet"), RULES, model)
