"""Allowing and blocking web addresses by rules on host and path.

Trying every rule on every address would cost rules times addresses. Instead,
each rule is filed under one literal token that every address it fits must
contain, the one that the fewest addresses hold. An address fetches only the
rules filed under its own tokens, and just for those a regular expression
decides. Rules without such a token are tried on every address.

Everything is built-in Spark SQL: distinct addresses are judged once, so a page
or host that very many rows share costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host (after the first '://') and path of an address.
ADDRESS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
TOKEN = "([A-Za-z0-9]+)"
#: Tokens of a rule that stand whole in every address it fits: no '*' touches them, and something follows.
WHOLE_TOKEN = r"(?<![A-Za-z0-9*])([A-Za-z0-9]+)(?=[^A-Za-z0-9*])"
#: Files the rules without a whole token.
ANY = ""


def url_host(url: Column) -> Column:
    """The host, port included, with A-Z in lower case; '' if there is none."""
    host = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path up to the query or fragment; '' if there is none."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _pattern(host: Column, path: Column) -> Column:
    """Fits the host or a subdomain of it, then a path that starts with ``path``; '*' is any text."""
    def literal(text: Column, wild: str) -> Column:
        return F.regexp_replace(F.regexp_replace(text, r"([^A-Za-z0-9*])", r"\\$1"), r"\*", wild)

    return F.concat(F.lit(r"(?s)\A(?:[^/]*\.)?"), literal(host, "[^/]*"), F.lit(r"(?=/|\z)"), literal(path, ".*"))


def _filed(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """``token, rule, verdict, pattern``: every rule under its rarest whole token."""
    text = F.concat("host", F.when(F.col("path") == "", "/").otherwise(F.col("path")))
    each = (rules.select(F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
                         F.coalesce("path", F.lit("")).alias("path"), "verdict").filter("host IS NOT NULL").distinct()
            .withColumn("token", F.explode(F.array_union(
                F.regexp_extract_all(text, F.lit(WHOLE_TOKEN), F.lit(1)), F.array(F.lit(ANY))))))
    wanted = tokens.join(each.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    rarest = F.min_by("token", F.struct(F.col("token") == ANY, F.coalesce("count", F.lit(0)), "token"))
    return (each.join(wanted, "token", "left").groupBy("host", "path", "verdict").agg(rarest.alias("token"))
            .select("token", F.concat("host", "path").alias("rule"), "verdict", _pattern(F.col("host"), F.col("path"))
                    .alias("pattern")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``page, host, path, rule, verdict`` for every row of ``pages``, whose columns are all in the struct ``page``.

    ``rules`` has the columns host, path and verdict. A rule fits its host and all
    subdomains if the address's path starts with the rule's; '*' stands for any text.
    Upper and lower case differ in paths only. Of the rules that fit, the longest
    decides, then the first in text order; a rule given with several verdicts has the
    first in text order. If none fits, ``rule`` is null and the verdict ``default``.
    Null addresses, and those without '://', have an empty host and path, and no rule fits them.
    A rule without a host is ignored; one without a path covers the whole host.
    """
    rows = pages.select(F.struct("*").alias("page"), F.col(url).alias("url"))
    rows = rows.select("page", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    address = F.concat("host", "path")
    distinct = rows.select(address.alias("address")).filter("address <> ''").distinct()
    found = F.array_distinct(F.regexp_extract_all("address", F.lit(TOKEN), F.lit(1)))
    tokens = distinct.select("address", F.explode(F.array_append(found, F.lit(ANY))).alias("token"))
    best = F.struct(-F.length("rule"), "rule", "verdict")
    judged = (tokens.join(_filed(rules, tokens.select("token")), "token").filter(F.regexp_like("address", F.col("pattern")))
              .groupBy("address").agg(F.min(best).alias("best")))
    return (rows.join(judged, address == F.col("address"), "left")
            .select("page", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
