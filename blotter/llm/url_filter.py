"""Judging web pages by their URL alone: a list of rules, and a learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and path. It learns from a
small table of labelled URLs, so that a host named after gambling or link spam is recognised
wherever it moves. ``example_urls`` makes such a table from everyday topics.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.contamination import LOWER, UPPER

#: Topics of hosts that a training corpus does without, and of hosts that it wants.
UNWANTED_TOPICS = """
    casino poker slots jackpot roulette betting bets gambling lottery wager bingo
    adult porn xxx sex erotic escort nude webcam hookup
    pills pharmacy viagra cialis steroids slimming
    ads adserver advert banner popup track tracker clicks affiliate doubleclick
    spam linkfarm backlinks traffic giveaway prizes payday loans replica
    warez torrent crack keygen malware phishing"""
WANTED_TOPICS = """
    news weather library museum university school college education hospital health garden
    cooking recipes travel history science physics biology chemistry mathematics engineering
    theatre music painting literature poetry grammar language translation dictionary
    council parliament government justice environment energy transport railway harbour airport
    football cycling running chess hiking sailing fishing
    forum community journal letters archive notes writing reading teaching research
    software database compiler network hardware electronics
    forest mountain river island weathering animals birds insects
    family children parents wedding housing furniture clothing kitchen
    zeitung wissenschaft geschichte gesundheit verein stadt nachrichten bibliothek
    histoire sciences cuisine voyage quotidien bibliotheque enseignement
    noticias historia ciencia cocina viajes biblioteca universidad ciudad"""
#: Words that stand beside a topic in both kinds of host.
COMPANIONS = "online best free cheap win top my the x club world farm shop live"
PLACES = ["http://{0}.com/", "https://www.{0}-{1}.net/en/1", "http://{1}-{0}.org/de/page.html",
          "https://{1}{0}.com/fr/20/", "http://blog.{0}.net/archive/3", "https://m.{0}.org/es/405"]
NGRAM_SIZES = (3, 4, 5)
#: Blocking a wanted page counts as much as letting this many unwanted ones pass.
LOSS_WEIGHT = 4
FEATURES = 1 << 16


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and for the paths that start with the given one."""

    verdict: str
    host: str
    path: str


def parse_rules(lines: str) -> list[Rule]:
    """Rules from lines such as ``block example.org/es/``."""
    rules = []
    for line in filter(None, map(str.strip, lines.splitlines())):
        verdict, place = line.split()
        host, slash, path = place.partition("/")
        rules.append(Rule(verdict, host, slash + path))
    return rules


def host_of(url: str) -> Column:
    """What stands between the first :// and the path, query or fragment; A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: str) -> Column:
    """What stands between the host and the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def first_fitting(rules: list[Rule], verdict: bool = False) -> Column:
    """The longest rule that fits host and path, as text or as its verdict; null if none does.

    Of equally long rules, blocking ones come first.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "block")):
        fits = (((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host))
                & F.col("path").startswith(rule.path))
        found = F.when(fits, rule.verdict if verdict else rule.host + rule.path).otherwise(found)
    return found


def example_urls(spark: SparkSession) -> DataFrame:
    """A small labelled table: url, and label 1 for those to block; each topic in several places."""
    def urls(topics: str, label: int) -> DataFrame:
        words = [F.explode(F.split(F.lit(" ".join(x.split())), " ")) for x in (topics, COMPANIONS)]
        named = spark.range(1).select(words[0].alias("topic")).select("topic", words[1].alias("beside"))
        places = F.array(*(F.format_string(p.replace("{0}", "%1$s").replace("{1}", "%2$s"), "topic",
                                           "beside") for p in PLACES))
        return named.select(F.explode(places).alias("url"), F.lit(label).alias("label")).distinct()
    return urls(UNWANTED_TOPICS, 1).union(urls(WANTED_TOPICS, 0))


def _features(urls: DataFrame) -> DataFrame:
    """Adds ``features``, the hashed character n-grams of host and path."""
    letters = F.split(F.concat(F.lit("."), "host", "path"), "")

    def grams(size: int) -> Column:
        starts = F.expr(f"sequence(0, greatest(size(letters) - {size}, 0))")
        return F.transform(starts, lambda i: F.concat_ws("", *(F.get("letters", i + k) for k in range(size))))
    split = urls.withColumn("letters", letters).withColumn(
        "grams", F.concat(*(grams(size) for size in NGRAM_SIZES)))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams",
                     outputCol="features").transform(split)


def judge_urls(pages: DataFrame, rules: list[Rule], examples: DataFrame | None = None,
               threshold: float = 2 / 3) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and score.

    The longest fitting rule decides, otherwise the model: pages with a ``score``, the probability
    to be unwanted, over the threshold are blocked, by default those twice as likely unwanted as
    wanted. ``examples`` has url and label (1: unwanted,
    0: wanted); rows with a null are left out. Without any rows no page is unwanted. A null URL
    and one without :// have an empty host and path. Repeated rows are judged alike.
    """
    spark = pages.sparkSession
    labelled = (example_urls(spark) if examples is None else examples).dropna(subset=["url", "label"])
    known = _features(labelled.select(
        F.col("label").cast("double"), F.when(F.col("label") == 0, LOSS_WEIGHT).otherwise(1).alias("weight"),
        host_of("url").alias("host"), path_of("url").alias("path")).coalesce(1))
    urls = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    if known.isEmpty():
        scored = urls.withColumn("score", F.lit(0.0))
    else:
        model = LogisticRegression(regParam=0.0002, standardization=False, maxIter=50,
                                   weightCol="weight").fit(known)
        scored = model.transform(_features(urls)).withColumn(
            "score", F.element_at(vector_to_array("probability"), 2))
    learned = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", first_fitting(rules).alias("rule"),
                         F.coalesce(first_fitting(rules, verdict=True), learned).alias("verdict"), "score")
