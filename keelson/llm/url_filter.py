"""URL filtering: explicit host and path rules first, then a reputation of the host.

The reputation is an empirical-Bayes estimate of the share of good pages. Labelled outcomes are
summed per host, registered domain and suffix; each level's beta prior is centred on the estimate
of the level above and weighted by how much the groups of that level differ, so a host with few
labels stays near its domain and one with many speaks for itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.session import stored_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

MIN_GOOD_SHARE = 0.6
BOUND_DEVIATIONS = 1.645
MAX_PRIOR_WEIGHT = 1000.0


@dataclass(frozen=True)
class Rule:
    """``action`` (allow or block) for a host with its subdomains, below a path."""

    action: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


CORPUS_RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
                Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))

# Second labels under which each country registers domains; elsewhere the last label is the suffix.
_SECOND_LABELS = {
    "ae": "ac co gov mil net org sch", "ar": "com edu gob gov int mil net org tur", "at": "ac co gv or",
    "au": "asn com edu gov id net org", "bd": "ac com edu gov mil net org", "bo": "com edu gob int mil net org tv",
    "br": "adv agr art blog com coop eco edu eng gov ind inf jus leg med mil net org tur tv wiki", "cn": "ac com edu gov mil net org",
    "co": "com edu gov mil net nom org", "cy": "ac com gov ltd net org", "ec": "com edu fin gob gov info med mil net org pro",
    "eg": "com edu gov mil net org sci", "es": "com edu gob nom org", "fr": "asso com gouv nom prd tm", "gh": "com edu gov mil org",
    "gr": "com edu gov net org", "hk": "com edu gov idv net org", "id": "ac biz co desa go mil my net or sch web",
    "il": "ac co gov idf k12 muni net org", "in": "ac co edu firm gen gov ind mil net nic org res", "it": "edu gov",
    "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go info me mobi ne or sc", "kr": "ac co es go hs kg mil ms ne or pe re sc",
    "lk": "ac assn com edu gov grp hotel int ltd net ngo org sch soc web", "ma": "ac co gov net org press",
    "mx": "com edu gob net org", "my": "com edu gov mil name net org", "ng": "com edu gov mil mobi name net org sch",
    "nz": "ac co cri geek gen govt health iwi kiwi maori mil net org parliament school", "pe": "com edu gob mil net nom org",
    "ph": "com edu gov mil net ngo org", "pk": "com edu fam gob gok gon gop gos gov net org web", "pl": "biz com edu gov info net org",
    "pt": "com edu gov int net nome org publ", "py": "com coop edu gov mil net org", "sa": "com edu gov med net org pub sch",
    "sg": "com edu gov net org per", "th": "ac co go in mi net or", "tr": "av bel biz com dr edu gen gov info k12 mil name net org pol tv web",
    "tw": "club com ebiz edu game gov idv mil net org", "ua": "com edu gov in net org", "uk": "ac co gov ltd me net nhs org plc police sch",
    "uy": "com edu gub mil net org", "ve": "co com edu gob gov info mil net org web", "vn": "ac biz com edu gov health info int name net org pro",
    "za": "ac co edu gov law mil net nom org school web",
}
TWO_PART_SUFFIXES = tuple(f"{label}.{country}" for country, labels in _SECOND_LABELS.items() for label in labels.split())


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty for a null or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _first_rule(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of name and action; null if none does."""
    chosen = F.lit(None).cast("struct<name:string,action:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.action).alias("action"))).otherwise(chosen)
    return chosen


def _has_two_part_suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -2).isin(*TWO_PART_SUFFIXES)


def _registered_domain(host: Column) -> Column:
    """The suffix and the label before it, as bbc.co.uk of news.bbc.co.uk."""
    return F.when(_has_two_part_suffix(host), F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def _suffix(host: Column) -> Column:
    return F.when(_has_two_part_suffix(host), F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))


def _spread(groups: DataFrame) -> tuple[float, float]:
    """Overall good share and prior weight of beta-binomial groups (``good``, ``n``), by moments."""
    sums = groups.agg(F.sum("good").alias("good"), F.sum("n").alias("n"), F.count("*").alias("k"),
                      F.sum(F.col("n") * F.col("n")).alias("squares"),
                      F.sum(F.col("good") * F.col("good") / F.col("n")).alias("between")).first()
    if not sums["n"]:
        return 0.5, 2.0
    n, share = float(sums["n"]), float(sums["good"]) / float(sums["n"])
    noise = share * (1 - share)
    room = n - float(sums["squares"]) / n
    excess = float(sums["between"]) - n * share * share - (sums["k"] - 1) * noise
    if room <= 0 or excess <= 0 or noise <= 0:
        return share, MAX_PRIOR_WEIGHT
    return share, min(max(noise * room / excess - 1, 1.0), MAX_PRIOR_WEIGHT)


def host_reputation(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """``host, good_share, lower_bound`` for every host of ``hosts``.

    ``outcomes`` holds ``host`` and ``good`` (1 or 0; other rows don't count). A host without
    labels takes the estimate of its domain, suffix or the whole, with the spread of its prior.
    """
    per_host = outcomes.where(F.col("good").isin(0, 1)).groupBy("host").agg(
        F.sum("good").alias("good"), F.count("*").alias("n"))
    names = {"suffix": _suffix(F.col("host")), "domain": _registered_domain(F.col("host")), "host": F.col("host")}
    known = hosts.select("host").distinct().select("host", names["suffix"].alias("suffix"), names["domain"].alias("domain"))
    share = None
    for level, name in names.items():
        groups = stored_table(
            per_host.groupBy(name.alias(level)).agg(F.sum("good").alias("good"), F.sum("n").alias("n")), f"{level}-outcomes")
        overall, weight = _spread(groups)
        prior = F.lit(overall) if share is None else F.col("share")
        good, n = F.coalesce("good", F.lit(0)), F.coalesce("n", F.lit(0))
        known = known.join(groups, level, "left").withColumn("a", prior * weight + good).withColumn(
            "b", (1 - prior) * weight + n - good).withColumn("share", F.col("a") / (F.col("a") + F.col("b"))).drop("good", "n")
        share = F.col("share")
    total = F.col("a") + F.col("b")
    deviation = F.sqrt(F.col("a") * F.col("b") / (total * total * (total + 1)))
    return known.select("host", F.col("share").alias("good_share"),
                        F.greatest(F.col("share") - BOUND_DEVIATIONS * deviation, F.lit(0.0)).alias("lower_bound"))


def filter_urls(pages: DataFrame, labels: DataFrame, rules: tuple[Rule, ...] = CORPUS_RULES,
                min_good_share: float = MIN_GOOD_SHARE) -> DataFrame:
    """``page_id, host, path, rule, verdict, good_share, lower_bound`` for every row of ``pages``.

    The longest rule that fits decides. Elsewhere a page is allowed if the lower posterior bound
    of its host's share of good pages reaches ``min_good_share``. ``labels`` gives ``page_id`` and
    ``good``; it may be empty or hold nulls, unknown and repeated ids. Urls that are null or have
    no ``://`` have an empty host and share one reputation. Rows that repeat stay repeated.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    outcomes = parsed.select("page_id", "host").join(labels.select("page_id", "good"), "page_id")
    judged = parsed.join(stored_table(host_reputation(outcomes, parsed), "host-reputation"), "host", "left")
    rule = _first_rule(rules, F.col("host"), F.col("path"))
    own = F.when(F.col("lower_bound") >= min_good_share, "allow").otherwise("block")
    return judged.withColumn("chosen", rule).select(
        "page_id", "host", "path", F.col("chosen.name").alias("rule"),
        F.coalesce("chosen.action", own).alias("verdict"), "good_share", "lower_bound")
