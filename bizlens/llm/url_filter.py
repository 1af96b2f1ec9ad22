"""URL filtering: a list of unwanted URLs plus a few host and path rules.

Listed URLs are compared in canonical form.  A blocked Bloom filter lets possible
hits through to an exact hash join, which removes its false positives; all other
URLs skip the join.  Rules override the list.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.bloom import BlockedBloomFilter

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Query parameters that name a visit, not a page.
TRACKING_PARAMETERS = r"^(utm_[a-z]+|ref|gclid|fbclid)(=|$)"


class UrlRule(NamedTuple):
    """A host with its subdomains, below a path, as in ``example.com/de/``."""

    verdict: str
    rule: str

    @property
    def host(self) -> str:
        return self.rule.partition("/")[0]

    @property
    def path(self) -> str:
        return self.rule[len(self.host):]


def _after_scheme(url: Column) -> Column:
    start = F.locate("://", url)
    return F.coalesce(F.when(start > 0, F.substring(url, start + 3, F.length(url))), F.lit(""))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(
        F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of one page.

    Drops the scheme, ``www.``, default ports, fragments, closing slashes and tracking
    parameters, and sorts the other parameters.  Null without a host.
    """
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(url_path(url), r"/+$", "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETERS))
    return F.when(host != "", F.concat(host, path, F.lit("?"), F.array_join(F.sort_array(kept), "&")))


def _rule_column(rules: Sequence[UrlRule], field: str) -> Column:
    """``field`` of the longest rule that fits the columns host and path, else null."""
    host, path = F.col("host"), F.col("path")
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.rule)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, field))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[UrlRule] = (),
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Allow or block every page by its URL.

    ``listed`` has unwanted URLs in its column ``url``; ``rules`` is a short list that
    overrides it, the longest fitting rule first.  Returns one row per page, repeated
    rows included: the id, host, path, rule (null if none fits), verdict and listed.
    Pages with a null URL or one without ``://`` have an empty host and path and are
    allowed.  An empty list blocks nothing.  Other columns are ignored.
    """
    unwanted = listed.select(canonical_url(F.col("url")).alias("canonical")).where(
        "canonical IS NOT NULL").distinct()
    bloom = BlockedBloomFilter.of(unwanted.select(F.xxhash64("canonical").alias("hash")), "hash")
    urls = pages.select(
        F.col(id_column),
        url_host(F.col(url_column)).alias("host"),
        url_path(F.col(url_column)).alias("path"),
        canonical_url(F.col(url_column)).alias("canonical"),
    )
    possible = F.col("canonical").isNotNull() & bloom.may_contain(F.xxhash64("canonical"))
    exact = unwanted.select("canonical", F.lit(True).alias("listed")).hint("shuffle_hash")
    hits = urls.where(possible).join(exact, "canonical", "left").select(
        *[c for c in urls.columns], F.coalesce("listed", F.lit(False)).alias("listed"))
    judged = hits.unionByName(urls.where(~possible).withColumn("listed", F.lit(False)))
    return judged.select(
        id_column, "host", "path",
        _rule_column(rules, "rule").alias("rule"),
        F.coalesce(
            _rule_column(rules, "verdict"),
            F.when(F.col("listed"), "block").otherwise("allow"),
        ).alias("verdict"),
        "listed",
    )
