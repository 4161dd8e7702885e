"""Filtering URLs by fixed rules and by the empirical-Bayes reputation of their hosts.

A host's rate of bad pages is taken to be beta-distributed around its registered domain's, that
around its suffix's, and that around the rate of all pages. How closely each level follows the one
above is estimated from the labelled pages themselves. A host with few labels so inherits the
standing of its neighbours, and one with many is judged on its own. Only built-in functions are
used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.errors import InvalidInput
from marketlake.llm.cluster import scratch, stored
from marketlake.plans.bounds import broadcast_if_small
from marketlake.plans.joins import lookup_join

# Common public suffixes of two labels; any other host's suffix is its last label.
SECOND_LEVEL_SUFFIXES = tuple(
    "ac.jp ac.uk co.id co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx "
    "com.tr com.tw gov.uk ne.jp org.au org.uk".split()
)


@dataclass(frozen=True)
class Rule:
    """A fixed ``verdict`` for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise InvalidInput(f"a rule allows or blocks; it cannot {self.verdict!r}")

    @classmethod
    def parse(cls, verdict: str, name: str) -> "Rule":
        """The rule that is written ``HOST`` or ``HOST/PATH``."""
        host, _, path = name.partition("/")
        return cls(verdict, host, f"/{path}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class ReputationPolicy:
    """A host is blocked if its rate exceeds ``max_bad_rate`` by ``z`` posterior deviations.

    ``strength_range`` bounds how many pages a prior may be worth, and ``default_strength`` is used
    for a level on which no two siblings have labels.
    """

    max_bad_rate: float = 0.5
    z: float = 1.645
    strength_range: tuple[float, float] = (1.0, 200.0)
    default_strength: float = 10.0
    suffixes: tuple[str, ...] = SECOND_LEVEL_SUFFIXES


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Add to each ``url`` its ``host, path, rule, verdict, bad_rate`` and ``bad_rate_low``.

    The longest rule that fits gives the verdict, the first of equally long ones; without one, the
    :func:`host_reputation` learned from ``outcomes`` does. A URL that is null or has no ``://`` has
    an empty host and path, and the standing of a host about which nothing is known. Every row
    stays, repeated or not, and columns named like the added ones are replaced.
    """
    parsed = pages.select(
        F.struct("*").alias("row"), extract_host("url"), extract_path("url")
    )
    sites = host_reputation(outcomes, pages, policy).select(
        "site", "bad_rate", "bad_rate_low"
    )
    rated = lookup_join(
        parsed.withColumn("site", _normalize_host(F.col("host"))),
        broadcast_if_small(sites, 2 * F.octet_length("site")),
        "site",
        "left",
    )
    learned = F.when(F.col("bad_rate_low") > policy.max_bad_rate, "block").otherwise(
        "allow"
    )
    rule = _longest_matching_rule(rules)
    judged = rated.withColumns(
        {"rule": rule["name"], "verdict": F.coalesce(rule["verdict"], learned)}
    )
    row = F.col("row")
    for name in ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"):
        row = row.withField(name, F.col(name))
    return judged.select(row.alias("row")).select("row.*")


def host_reputation(
    outcomes: DataFrame, pages: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """The posterior of every host in ``outcomes`` (``url, bad``) or in ``pages`` (``url``).

    Returns ``site`` (the host without user, port or final dot), ``domain``, ``suffix``, its
    labelled pages ``n`` and ``n_bad``, the posterior mean ``bad_rate``, and ``bad_rate_low``, which
    is ``policy.z`` deviations below it. Each row of ``outcomes`` counts once unless its label is
    null or it has no host. A prior leaves out the pages that update it, so none counts twice.
    """
    labelled = outcomes.select("url", F.col("bad").cast("boolean"))
    seen = labelled.unionByName(pages.select("url"), allowMissingColumns=True)
    seen = seen.select(_normalize_host(extract_host("url")).alias("site"), "bad")
    label = F.when(F.col("site") != "", F.col("bad"))
    counts = seen.groupBy("site").agg(
        F.count(label).alias("n"), F.count_if(label).alias("n_bad")
    )

    with scratch(pages.sparkSession) as keep:
        sites = keep(
            counts.withColumns(_suffix_and_domain(F.col("site"), policy.suffixes))
        )
        domains = keep(_sum_counts(sites, "suffix", "domain"))
        suffixes = _sum_counts(domains, "suffix")
        n_all, n_bad_all = (F.lit(total or 0) for total in _sum_counts(domains).first())
        strengths = [
            _estimate_prior_strength(level, parent, policy)
            for level, parent in (
                (suffixes, ()),
                (domains, ("suffix",)),
                (sites, ("domain",)),
            )
        ]

        def beside(rows: DataFrame, level: DataFrame, key: str) -> DataFrame:
            totals = level.select(key, "n", "n_bad").toDF(
                key, f"{key}_n", f"{key}_n_bad"
            )
            return lookup_join(rows, totals, key)

        rows = beside(beside(sites, domains, "domain"), suffixes, "suffix")
        n = [F.col("suffix_n"), F.col("domain_n"), F.col("n"), F.lit(0)]
        n_bad = [F.col("suffix_n_bad"), F.col("domain_n_bad"), F.col("n_bad"), F.lit(0)]
        mean = (n_bad_all + 0.5) / (n_all + 1)
        for level, strength in enumerate(strengths):
            own, own_bad = n[level] - n[level + 1], n_bad[level] - n_bad[level + 1]
            mean = (own_bad + strength * mean) / (own + strength)
        deviation = F.sqrt(mean * (1 - mean) / (F.col("n") + strengths[-1] + 1))
        low = F.greatest(mean - policy.z * deviation, F.lit(0.0))
        posterior = rows.withColumns({"bad_rate": mean, "bad_rate_low": low})
        return stored(posterior.select(*sites.columns, "bad_rate", "bad_rate_low"))


def extract_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias("host")


def extract_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1).alias(
        "path"
    )


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _suffix_and_domain(site: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """The public suffix and the registered domain; an IP address is a domain without a suffix."""
    depth = F.lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_listed = F.substring_index(site, ".", -n_labels).isin(*suffixes)
        depth = F.when(is_listed, n_labels).otherwise(depth)
    is_address = site.rlike(r"\A(\[.*|[\d.]*)\z")

    def last_labels(n: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -n)

    return {
        "domain": F.when(is_address, site).otherwise(last_labels(depth + 1)),
        "suffix": F.when(is_address, "").otherwise(last_labels(depth)),
    }


def _sum_counts(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"))


def _estimate_prior_strength(
    level: DataFrame, parent: Sequence[str], policy: ReputationPolicy
) -> float:
    """The beta prior's a + b for one level, by the method of moments.

    Siblings' rates scatter around their pooled rate by chance, and by the correlation
    1 / (a + b + 1) between the pages of one sibling. The excess over chance gives the latter.
    """
    n = F.col("n").cast("double")
    n_bad = F.col("n_bad").cast("double")
    total = F.sum(n)
    rate = F.sum(n_bad) / F.sum(n)
    freedom = F.count("*") - 1
    variance = rate * (1 - rate)
    scatter = F.sum(n_bad * n_bad / n) - total * rate * rate
    families = (
        level.filter("n > 0")
        .groupBy(*parent)
        .agg(
            (scatter - variance * freedom).alias("excess"),
            (variance * (total - F.sum(n * n) / total - freedom)).alias("scale"),
        )
    )
    excess, scale = families.agg(F.sum("excess"), F.sum("scale")).first()
    if scale is None or scale < 1e-9:
        return policy.default_strength
    weakest, strongest = policy.strength_range
    return min(max(scale / excess - 1, weakest), strongest) if excess > 0 else strongest


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def if_fits(rule: Rule) -> Column:
        on_host = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        described = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(on_host & F.col("path").startswith(rule.path), described)

    by_length = sorted(rules, key=lambda rule: -len(rule.name))
    return F.coalesce(
        *map(if_fits, by_length), F.lit(None).cast("struct<name:string,verdict:string>")
    )
