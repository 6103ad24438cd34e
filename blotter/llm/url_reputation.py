"""URL filter: fixed rules first, then the reputation of the host.

A host is judged by what its pages turned out to be. Few hosts have many judged
pages, so a host's share of bad pages is shrunk towards that of its registered
domain, the domain's towards its suffix's, and that towards the share of all
pages. Each step is a beta-binomial model whose prior strength is estimated from
how much the hosts, domains or suffixes differ. A host is blocked when even the
lower bound of its share is too high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import lower_ascii
from blotter.session import cut_lineage

BROADCAST_BYTES = 16 << 20
# Suffixes of two labels under which names are registered; others have one label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp",
                      "or.jp", "com.br", "com.cn", "com.hk", "com.mx", "com.sg", "com.tr", "com.tw", "co.in", "co.kr",
                      "co.za")
MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^>]*>"
# Bounds of the correlation among pages of one unit, from which the prior's strength follows.
LEAST_SPREAD, MOST_SPREAD = 0.001, 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no `://`."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    part = lambda group: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    A rule is (verdict, host and path, like `example.com/en/`). It fits its host and
    all subdomains where the path starts with the rule's. Of two rules of the same
    length that fit, the one with the longer host wins.
    """
    def fits(text: str) -> Column:
        name, slash, rest = text.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)

    ordered = sorted(rules, key=lambda r: (-len(r[1]), -r[1].find("/"), r))
    none = F.lit(None).cast("string")
    return tuple(F.coalesce(*[F.when(fits(rule[1]), F.lit(rule[i])) for rule in ordered], none) for i in (1, 0))


def registered_domain(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host, without user and port; an address is a domain without suffix."""
    name = F.regexp_replace(host, r"^.*@|\.?(?::\d*)?$", "")
    labels = F.split(name, r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    address = name.rlike(r"^(\d+(\.\d+){3}|\[.*)$")
    long = last(2).isin(*TWO_LABEL_SUFFIXES)
    return (F.when(address, name).when(long, last(3)).otherwise(last(2)),
            F.when(address, F.lit("")).when(long, last(2)).otherwise(last(1)))


def poor_page(html: Column, least_words: int = 50) -> Column:
    """Whether a page has fewer than `least_words` words outside its markup; null if it has no html."""
    return F.regexp_count(F.regexp_replace(html, MARKUP, " "), F.lit(r"\S+")) < least_words


def _shrunk(units: DataFrame, prior: str) -> DataFrame:
    """Add alpha and beta of each unit's posterior; `prior` holds the share expected without its own pages.

    The strength of the prior comes from the variance between units, by moments.
    """
    p, n, bad = F.col(prior), F.col("n"), F.col("bad")
    chance = p * (1 - p)
    spread = units.agg(F.try_divide(F.sum(F.pow(bad - n * p, 2) - n * chance), F.sum(n * (n - 1) * chance))).first()[0]
    spread = MOST_SPREAD if spread is None else min(max(spread, LEAST_SPREAD), MOST_SPREAD)
    strength = 1 / spread - 1
    return units.withColumns({"alpha": bad + strength * p, "beta": n - bad + strength * (1 - p)})


def host_reputation(pages: DataFrame, host: str = "host", bad: str = "bad", deviations: float = 1.645) -> DataFrame:
    """One row per host: pages judged (n), bad ones, the posterior share of bad pages and its lower bound.

    `bad` is true, false or null (not judged). Pages are counted per host before
    anything is shuffled, so a host may hold any part of them. Hosts without judged
    pages get what is known of their domain. The lower bound lies `deviations`
    standard deviations under the share.
    """
    counts = pages.groupBy(F.col(host).alias("host")).agg(F.count(bad).alias("n"), F.count_if(bad).alias("bad"))
    domain, suffix = registered_domain(F.col("host"))
    hosts = cut_lineage(counts.select("host", "n", "bad", domain.alias("domain"), suffix.alias("suffix")))
    total = hosts.agg(F.sum("n"), F.sum("bad")).first()
    level = hosts.withColumn("prior", F.lit(((total[1] or 0) + 0.5) / ((total[0] or 0) + 1)))
    share = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    for unit in ("suffix", "domain"):
        units = level.groupBy(unit).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.first("prior").alias("prior"))
        level = level.drop("prior").join(_shrunk(units, "prior").select(unit, share.alias("prior")), unit)
    weight = F.col("alpha") + F.col("beta")
    sd = F.sqrt(F.col("alpha") * F.col("beta") / (weight * weight * (weight + 1)))
    return _shrunk(level, "prior").select("host", "n", "bad", share.alias("bad_share"),
                                          F.greatest(share - deviations * sd, F.lit(0.0)).alias("bad_at_least"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], bad: Column, key: str = "page_id", url: str = "url",
               limit: float = 0.5) -> DataFrame:
    """Every row's key, host, path, fitting rule and verdict (`allow` or `block`), and its host's share of bad pages.

    The verdict is the rule's; without a rule, `block` if over `limit` of the host's
    pages are bad even by the lower bound. `bad` judges a row of `pages`. Rows
    without a readable URL have an empty host, which is judged like any other.
    Repeated rows stay, a null key too.
    """
    host, path = host_and_path(F.col(url))
    known = cut_lineage(host_reputation(pages.select(host.alias("host"), bad.alias("bad"))))
    size = known.agg(F.sum(F.octet_length("host") + 64)).first()[0] or 0
    known = known.select("host", "bad_share", "bad_at_least")
    urls = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    judged = urls.join(F.broadcast(known) if size <= BROADCAST_BYTES else known, "host")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad_at_least") > limit, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(F.col("key").alias(key), "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, by_host).alias("verdict"), "bad_share", "bad_at_least")
