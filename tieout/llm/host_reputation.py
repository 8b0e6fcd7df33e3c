"""Empirical Bayes estimates of the bad-page rate for each host.

Rates follow a three-level hierarchical beta-binomial model: a suffix's prior is centered on the
global rate, a registered domain's on its suffix's rate, and a host's on its domain's rate. Prior
strength is estimated from the data at each level. Hosts with few labelled pages are therefore
shrunk toward the parent rate, while hosts with many stay close to their observed rate.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.beta import beta_quantile
from tieout.llm.urls import PUBLIC_SUFFIXES, normalize_host, suffix_and_domain, url_host
from tieout.operators.joins import lookup_join
from tieout.shipping import ship_library
from tieout.sources.scratch import materialize, stores_only_result

LEVELS = ["suffix", "domain", "site"]
# Prior strength as a pseudo-count of labelled pages. The default applies if it can't be estimated.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 200.0
DEFAULT_STRENGTH = 10.0


@stores_only_result
def host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate for each normalized host (`site`) in `outcomes`.

    `outcomes` must have a `url` and a boolean `bad` column. Returns one row per host with its
    `labelled` and `bad` page counts, the posterior mean `bad_rate`, and `bad_rate_bound`, the lower
    credible bound at the given `confidence`. Rows with a null `bad` or a URL without a host are not
    counted, but their `site` still appears in the output. Input rows are not deduplicated.
    """
    if not 0 < confidence < 1:
        raise ValueError("the confidence must lie between 0 and 1")
    is_bad = F.when(F.col("site") != "", F.col("bad").cast("boolean"))
    site_counts = materialize(
        outcomes.select(normalize_host(url_host()).alias("site"), "bad")
        .groupBy("site")
        .agg(F.count(is_bad).alias("labelled"), F.count_if(is_bad).alias("bad"))
        .select("*", *suffix_and_domain(F.col("site"), suffixes))
    )
    level_counts = [site_counts]
    for depth in reversed(range(len(LEVELS))):
        totals = (
            _exact_sum(_effective_count(name)).alias(name)
            for name in ("labelled", "bad")
        )
        level_counts.insert(0, level_counts[0].groupBy(LEVELS[:depth]).agg(*totals))
    total_labelled, total_bad = level_counts[0].first()
    root_params = {
        "alpha": F.lit(1 + total_bad),
        "beta": F.lit(1 + total_labelled - total_bad),
    }

    posterior = _update_posterior(level_counts[1].withColumns(root_params))
    for depth, nodes in enumerate(level_counts[2:], start=1):
        parents = posterior.select(*LEVELS[:depth], "alpha", "beta")
        posterior = _update_posterior(
            lookup_join(nodes, parents, LEVELS[:depth], "inner")
        )

    @F.arrow_udf("double")
    def lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(alpha.to_numpy(), beta.to_numpy(), 1 - confidence)
        )

    ship_library(outcomes.sparkSession)
    return posterior.select(
        *reversed(LEVELS),
        "labelled",
        "bad",
        (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("bad_rate"),
        lower_bound("alpha", "beta").alias("bad_rate_bound"),
    )


def _effective_count(count_col: str) -> Column:
    """Return the count a node contributes to its parent, discounted as its pages are correlated."""
    return (
        F.col(count_col)
        * (DEFAULT_STRENGTH + 1)
        / (DEFAULT_STRENGTH + F.col("labelled"))
    )


def _exact_sum(value: Column) -> Column:
    """Sum with exact decimal arithmetic, so the result doesn't depend on task completion order."""
    return F.coalesce(F.sum(value.cast("decimal(24,14)")).cast("double"), F.lit(0.0))


def _update_posterior(nodes: DataFrame) -> DataFrame:
    """Replace the parent's posterior parameters (`alpha`, `beta`) with each node's own.

    The prior mean is the parent's mean excluding the node's pages, to avoid double counting.
    """
    n_pages, n_bad = F.col("labelled"), F.col("bad")
    leave_one_out_count = F.col("alpha") + F.col("beta") - _effective_count("labelled")
    leave_one_out_rate = (
        F.col("alpha") - _effective_count("bad")
    ) / leave_one_out_count
    prior_mean = F.greatest(F.least(leave_one_out_rate, F.lit(1 - 1e-6)), F.lit(1e-6))
    nodes = materialize(nodes.withColumn("mean", prior_mean))
    strength = _estimate_prior_strength(nodes)
    return nodes.withColumns(
        {
            "alpha": strength * F.col("mean") + n_bad,
            "beta": strength * (1 - F.col("mean")) + n_pages - n_bad,
        }
    )


def _estimate_prior_strength(nodes: DataFrame) -> float:
    """Estimate the prior strength by the method of moments.

    The intraclass correlation of a node's pages is 1 / (strength + 1). Each node has a weight of at
    most 1, so the largest node can't dominate the estimate.
    """
    n_pages = F.col("labelled").cast("double")
    n_bad = F.col("bad")
    mean = F.col("mean")
    products = (
        (n_bad - n_pages * mean) ** 2
        - n_bad * (1 - mean) ** 2
        - (n_pages - n_bad) * mean**2
    )
    weight = (n_pages - 1) / (n_pages + DEFAULT_STRENGTH)
    moments = products / (n_pages * (n_pages - 1)), mean * (1 - mean)
    weighted_sums = (_exact_sum(weight * moment) for moment in moments)
    covariance, variance = nodes.filter(n_pages > 1).agg(*weighted_sums).first()
    if not variance:
        return DEFAULT_STRENGTH
    strength = variance / covariance - 1 if covariance > 0 else MAX_STRENGTH
    return min(max(strength, MIN_STRENGTH), MAX_STRENGTH)
