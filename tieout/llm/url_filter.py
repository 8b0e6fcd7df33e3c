"""URL filtering by explicit allow/block rules, falling back to host reputation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.host_reputation import host_reputation
from tieout.llm.urls import PUBLIC_SUFFIXES, normalize_host, page_id, url_host, url_path
from tieout.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Assign a `verdict` to each row of `pages`, given `labels` (`url`, `bad`) for reviewed pages.

    `rules` map a host and path prefix, like `example.org/en/`, to ALLOW or BLOCK. Rules also apply
    to subdomains. The longest matching rule takes precedence, with ties broken by the longer host.
    If none matches, a page is blocked when its host's bad-page rate exceeds `max_bad_rate` at the
    given `confidence`. Returns `page_id`, `host`, `path`, `rule`, `verdict`, and the host's
    `bad_rate` and `bad_rate_bound` from `host_reputation`.

    A URL that is null or lacks `://` has an empty host and path, and the reputation of an unknown
    host. URLs are never truncated. Duplicate rows and rows with a null id are preserved. Without
    labels, only rules can block a page. Empty input gives an empty result.
    """
    unlabelled = pages.select(F.col("url").cast("string"), F.lit(None).cast("boolean"))
    labelled = labels.select(F.col("url").cast("string"), F.col("bad").cast("boolean"))
    reputation = host_reputation(labelled.union(unlabelled), confidence, suffixes)

    parsed_urls = pages.select(page_id(), url_host(), url_path())
    parsed_urls = parsed_urls.withColumn("site", normalize_host(F.col("host")))
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return (
        lookup_join(parsed_urls, reputation, ["site"])
        .withColumn("fit", _longest_matching_rule(rules or {}))
        .select(
            "page_id",
            "host",
            "path",
            "fit.rule",
            F.coalesce("fit.verdict", reputation_verdict).alias("verdict"),
            "bad_rate",
            "bad_rate_bound",
        )
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    matches = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), len(rule.split("/")[0])), reverse=True
    ):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(f"the rule {rule} must say {ALLOW} or {BLOCK}")
        host, slash, path = rule.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(f".{host.lower()}")
        result = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        matches.append(
            F.when(host_matches & F.col("path").startswith(slash + path), result)
        )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
