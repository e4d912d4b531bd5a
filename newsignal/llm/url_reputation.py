"""URL filters: explicit rules first, then an empirical-Bayes reputation of hosts.

Pages with a known outcome (good or not) are counted by host.  A host with few
pages says little by itself, so its rate of good pages is shrunk towards that
of its registered domain, the domain's towards that of its suffix, and the
suffix's towards that of all pages, each by a beta-binomial prior.  A host is
blocked if even the upper bound of its rate is low.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsignal.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words of unwanted pages by topic; "~" is one separator or none.  Words with
# innocent uses, as in adult education, count only beside one that settles them.
UNWANTED = {
    "gambling": "casinos?|jackpots?|roulette|poker|sportsbooks?|sportwetten|apuestas|(free|best|live|online|sports?)~(bets?|betting|slots?)|(bets?|betting|slots?)~(bonus|win|online)",
    "drugs": "viagra|cialis|levitra|tramadol|(buy|cheap|diet|online)~(pills?|meds|steroids)|(pills?|meds|steroids)~(online|shop|store)",
    "adult": "porno?|xxx|hentai|(free|live|hot)~(sex|nudes?)|(adults?|sex)~(x|only|cams?|chat|dating|videos?)",
    "spam": "(spam|links?|clicks?)~(farms?|bots?)|ads?~(track|tracker|tracking|servers?|clicks?)",
}
EVIDENCE = r"(?i)(?<!\p{L})(?:" + "|".join(UNWANTED.values()).replace("(", "(?:").replace("~", "[-_. ]?") + r")(?!\p{L})"

# Common suffixes of two labels, below which names are registered as below .com.
LONG_SUFFIXES = tuple(
    """co.uk org.uk ac.uk gov.uk me.uk com.au net.au org.au edu.au gov.au co.nz org.nz co.jp ne.jp or.jp ac.jp co.kr or.kr co.in org.in
    com.br org.br com.ar com.mx com.co com.tr com.cn org.cn com.hk com.tw com.sg com.my co.id co.th co.za org.za co.il com.ua com.pl""".split()
)


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host, a slash and the start of a path; ``verdict`` is allow or block."""

    pattern: str
    verdict: str


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z in lower case; empty without a scheme."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty without a scheme."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as struct(size, rule, verdict); null if none does."""
    fits = []
    for r in rules:
        name, _, start = r.pattern.partition("/")
        fit = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        fits.append(F.when(fit, F.struct(F.lit(len(r.pattern)).alias("size"), F.lit(r.pattern).alias("rule"), F.lit(r.verdict).alias("verdict"))))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def page_outcome(url: Column, html: Column, min_words: int = 20, max_symbols: float = 0.1, max_evidence: float = 0.02) -> Column:
    """Whether a page is worth having: prose, and neither gambling, drugs, adult content nor spam.

    The body text must have enough words and few symbols.  One unwanted term in
    the host or path tells against the page; in the whole HTML, with title and
    links, more than ``max_evidence`` of them a word do, so a page may mention
    them.  Null without HTML, unless the URL tells already.
    """
    text = F.regexp_replace(html, r"(?is)<(script|style|nav|head)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    words = F.size(F.array_remove(F.split(text, r"\s+"), ""))
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))
    prose = (words >= min_words) & (symbols <= max_symbols * F.length(text))
    clean_url = ~F.concat(url_host(url), url_path(url)).rlike(EVIDENCE)
    return clean_url & prose & (F.regexp_count(html, F.lit(EVIDENCE)) <= max_evidence * words)


def host_reputation(
    outcomes: DataFrame, host_col: str = "host", good_col: str = "good", strength: float = 8.0, z: float = 1.645, domain_labels: int = 2
) -> DataFrame:
    """host, pages, rate, low and high for each host of ``outcomes``; one row for each host, also if none of its pages has an outcome.

    A level's prior is worth ``strength`` pages at the rate of the level above.
    ``low`` and ``high`` lie ``z`` standard deviations of the posterior from its
    mean.  A registered domain is the last ``domain_labels`` labels of the host,
    and one more below the suffixes of ``LONG_SUFFIXES``.
    """
    last = lambda k: F.substring_index("host", ".", -k)
    long = last(2).isin(*LONG_SUFFIXES)
    counts = outcomes.groupBy(F.col(host_col).alias("host")).agg(
        F.count(good_col).alias("n"), F.coalesce(F.sum(F.col(good_col).cast("long")), F.lit(0)).alias("k")
    )
    hosts = cut_lineage(
        counts.withColumn("domain", F.when(long, last(domain_labels + 1)).otherwise(last(domain_labels))).withColumn("suffix", F.when(long, last(2)).otherwise(last(1)))
    )
    every = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).select(((F.coalesce("k", F.lit(0)) + 1) / (F.coalesce("n", F.lit(0)) + 2)).alias("base"))
    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k")).crossJoin(F.broadcast(every))  # one row
    suffixes = suffixes.select("suffix", ((F.col("k") + strength * F.col("base")) / (F.col("n") + strength)).alias("suffix_rate"))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k")).join(suffixes, "suffix")
    domains = domains.select("domain", ((F.col("k") + strength * F.col("suffix_rate")) / (F.col("n") + strength)).alias("domain_rate"))
    a = F.col("k") + strength * F.col("domain_rate")
    rated = hosts.join(domains, "domain").select("host", F.col("n").alias("pages"), (a / (F.col("n") + strength)).alias("rate"))
    spread = z * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("pages") + strength + 1))
    return rated.withColumns({"low": F.greatest(F.lit(0.0), F.col("rate") - spread), "high": F.least(F.lit(1.0), F.col("rate") + spread)})


def judge_urls(
    pages: DataFrame, good: Column, rules: tuple[UrlRule, ...], id_col: str = "page_id", url_col: str = "url", min_rate: float = 0.5
) -> DataFrame:
    """``id_col``, host, path, rule, verdict, host_rate and host_high for each row of ``pages``.

    ``good`` says of each page whether it turned out well; null if unknown.  The
    longest rule that fits decides; other pages are blocked if the upper bound
    of their host's rate of good pages is below ``min_rate``.  URLs that are
    null or have no scheme share the empty host.  Repeated rows count each.
    """
    url = F.col(url_col)
    parsed = pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"), good.alias("good"))
    hosts = cut_lineage(host_reputation(parsed))
    judged = parsed.drop("good").join(hosts, "host").withColumn("best", best_rule(F.col("host"), F.col("path"), rules))
    return judged.select(
        id_col, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(F.col("high") < min_rate, "block").otherwise("allow")).alias("verdict"),
        F.col("rate").alias("host_rate"), F.col("high").alias("host_high"),
    )
