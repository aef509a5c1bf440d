"""Judges URLs by given host and path rules, and by rules mined from labels.

Labels of documents say which words unwanted text has: a classifier trained on
them labels pages by their own text. FP-growth then finds combinations of URL tokens that go with unwanted pages. Those
with enough support, confidence and lift become rules. A rule is filed under its
rarest token; a URL is looked up by its tokens, and a rule fits if the URL has
all of the rule's tokens. Everything is DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the classifier learns from, and pages that it labels for mining, about and at most.
SAMPLE_DOCS, SAMPLE_PAGES = 20_000, 200_000
_UNWANTED = "\x00unwanted"  # no token has a zero character


def host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(url: Column) -> Column:
    """Distinct tokens of a URL: labels of the host, parts of the path, names in the query. Numbers are one token."""
    labels = F.transform(F.split(host(url), r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split(path(url), r"[/._-]+"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"^\d+$", "0")))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\?([^#]*)", 1)
    names = F.transform(F.split(query, "&"), lambda x: F.concat(F.lit("query:"), F.substring_index(x, "=", 1)))
    return F.array_distinct(F.filter(F.concat(labels, parts, names), lambda x: ~x.endswith(":")))


def visible_text(html: Column) -> Column:
    """A page's text without tags, scripts and styles. NULL is empty."""
    return F.coalesce(F.regexp_replace(html, r"(?is)<script\b.*?</script>|<style\b.*?</style>|<[^>]*>", " "), F.lit(""))


def _sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows, or about ``most`` of them, drawn by a hash of ``key``."""
    share = most / max(most, rows.select(key).count())
    return rows.where((F.xxhash64(key) / 2.0**64 + 0.5) <= share)


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels pages (``page_id, url, html``) by their text: ``url, unwanted``.

    Learns from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, unwanted`` boolean),
    by the words that a text has, each counted once, so that length says little. Both the
    learned documents and the labelled pages are bounded samples. Without labels of
    both kinds there are no rows."""
    known = _sample(labels.where("unwanted is not null and doc_id is not null").select(F.col("doc_id").alias("its"), "unwanted"), "its", SAMPLE_DOCS)
    words = lambda text: F.array_distinct(F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != ""))
    learned = docs.join(known, F.col("doc_id") == F.col("its")).select(
        words(F.coalesce("text", F.lit(""))).alias("words"), F.col("unwanted").cast("double").alias("label")
    )
    if learned.select("label").distinct().count() < 2:
        return pages.select("url", F.lit(None).cast("boolean").alias("unwanted")).limit(0)
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 14)
    model = Pipeline(stages=[hashed, NaiveBayes()]).fit(learned)
    sample = _sample(pages, "page_id", SAMPLE_PAGES).select("url", words(visible_text(F.col("html"))).alias("words"))
    return model.transform(sample).select("url", (F.col("prediction") == 1).alias("unwanted"))


def mine(
    labelled: DataFrame, support: float = 0.002, pages: int = 20, confidence: float = 0.6, lift: float = 2.0
) -> DataFrame:
    """Rules from ``labelled`` (``url, unwanted`` boolean): ``antecedent, confidence, lift, support``.

    At least a share ``support`` of all URLs, and so many ``pages``, are unwanted
    and have a rule's tokens. Rows with a NULL label or without tokens are ignored. Without rows there are no rules.
    """
    basket = F.when(F.col("unwanted"), F.array_append("tokens", F.lit(_UNWANTED))).otherwise(F.col("tokens"))
    baskets = labelled.where("unwanted is not null").select("unwanted", tokens(F.col("url")).alias("tokens"))
    baskets = baskets.where(F.size("tokens") > 0).select(basket.alias("items"))
    support = min(1.0, max(support, pages / max(1, baskets.count())))
    model = FPGrowth(minSupport=support, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where((F.col("consequent") == F.array(F.lit(_UNWANTED))) & (F.col("lift") >= lift))
    return rules.select("antecedent", "confidence", "lift", "support")


def unwanted(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id`` of the pages (``page_id, url``) that a mined rule fits, each once."""
    split = pages.select("page_id", tokens(F.col("url")).alias("tokens"))
    each = split.select("page_id", "tokens", F.explode("tokens").alias("token"))
    numbered = rules.select(F.sort_array("antecedent").alias("antecedent")).distinct()
    entries = numbered.select("antecedent", F.explode("antecedent").alias("token"))
    # The rarest token is the one that fewest URLs have: then few URLs meet a rule that doesn't fit them.
    frequent = each.join(entries.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    index = entries.join(frequent, "token").groupBy("antecedent").agg(F.min(F.struct("n", "token"))["token"].alias("token"))
    fits = each.join(index, "token").where(F.size(F.array_except("antecedent", "tokens")) == 0)
    return fits.select("page_id").distinct()


def rule_for(host_: Column, path_: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or NULL.

    ``rules`` are (verdict, ``host/path``); one fits its host and all hosts below
    it, if the URL's path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decided, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host_ == name) | host_.endswith("." + name)) & path_.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decided).otherwise(verdict)
    return rule, verdict


def judge(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Verdict on every page (``page_id, url``): ``page_id, host, path, rule, verdict``.

    Given rules come first; where none fits, a page is blocked if a mined rule
    fits it, and allowed otherwise. URLs that are NULL or without ``://`` have an
    empty host and path. Repeated rows are judged alike.
    """
    found = unwanted(pages, mine(labelled)).withColumnRenamed("page_id", "__fits")
    pages = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("__fits").isNotNull(), "block").otherwise("allow")
    joined = pages.join(found, F.col("page_id") == F.col("__fits"), "left")
    return joined.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"))
