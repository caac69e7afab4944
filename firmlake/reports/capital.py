"""Share capital distribution reports. All amounts are exact decimals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.aggregates import sum_amounts
from firmlake.functions.conversions import AMOUNT_TYPE
from firmlake.operators.ordering import top_n_per_group
from firmlake.operators.quantiles import (
    percentile_position,
    rank_distinct_values,
    discrete_percentile,
)
from firmlake.operators.skew import balanced_join
from firmlake.plans.gold import summarize_partners
from firmlake.scratch import save

PERCENTILES = (10, 25, 50, 75, 90, 99)

_PEER_GROUP_KEY = ("cod_porte", "natureza_juridica")
# Precision fits any row count, but is low enough that multiplying by an amount preserves two decimal places.
_COUNT_TYPE = "decimal(19,0)"
# A double has 15 significant digits, two of which are needed for cents.
_MAX_EXACT_DOUBLE = 1e13


def summarize_capital(companies: DataFrame) -> DataFrame:
    """Compute the exact total, median, 99th percentile and top 1% total of capital per size code."""
    capital = F.col("capital_social")
    frequency = F.col("n_copies")
    n_values = F.col("n_values")
    n_above = n_values - F.col("n_below") - frequency
    n_in_top_percent = F.greatest(
        F.least(frequency, percentile_position(n_values, 1) - n_above), F.lit(0)
    )
    ranked = rank_distinct_values(companies, ["cod_porte"], "capital_social")
    return ranked.groupBy("cod_porte").agg(
        F.sum(frequency).alias("n_companies"),
        F.max(n_values).alias("n_amounts"),
        sum_amounts(capital * frequency.cast(_COUNT_TYPE)).alias("total_capital"),
        discrete_percentile("capital_social", 50).alias("median_capital"),
        discrete_percentile("capital_social", 99).alias("p99_capital"),
        sum_amounts(capital * n_in_top_percent.cast(_COUNT_TYPE)).alias(
            "top_percent_capital"
        ),
    )


def estimate_quantiles(
    companies: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate capital percentiles per legal form, with a relative rank error of at most ``1 / accuracy``.

    Each result is an amount from the input. No sort is needed: only bounded-size quantile sketches are shuffled.
    """
    amounts = companies.select("natureza_juridica", "capital_social").dropna(
        subset="capital_social"
    )
    amounts = amounts.withColumn("estimate", F.col("capital_social").cast("double"))
    quantiles = amounts.groupBy("natureza_juridica").agg(
        F.count("*").alias("n_amounts"),
        F.percentile_approx(
            "estimate", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("estimates"),
    )
    exploded = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("percent", "estimate")
    estimates = save(
        quantiles.select("natureza_juridica", "n_amounts", exploded),
        largest=F.max(F.abs("estimate")),
    )
    columns = ("natureza_juridica", "percent", "n_amounts")
    if (estimates.metrics["largest"] or 0) < _MAX_EXACT_DOUBLE:
        return estimates.frame.select(
            *columns, F.col("estimate").cast(AMOUNT_TYPE).alias("capital_social")
        )
    # The sketch uses doubles, which lose precision on very large amounts, so join back to recover the exact decimal.
    matched_amounts = balanced_join(
        amounts, estimates, ["natureza_juridica", "estimate"], null_safe=True
    )
    return matched_amounts.groupBy(*columns).agg(
        F.min("capital_social").alias("capital_social")
    )


def rank_by_capital(
    companies: DataFrame, partners: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` companies by capital per legal form with partner counts, breaking ties by smallest key."""
    valid_companies = companies.dropna(
        subset=["cnpj", "natureza_juridica", "capital_social"]
    )
    capital_by_key = valid_companies.groupBy("natureza_juridica", "cnpj").agg(
        F.max("capital_social").alias("capital_social")
    )
    top_companies = save(
        top_n_per_group(
            capital_by_key, ["natureza_juridica"], [F.desc("capital_social"), "cnpj"], n
        )
    )
    matched_partners = balanced_join(partners, top_companies, "cnpj", "semi")
    joined = top_companies.frame.join(
        summarize_partners(matched_partners), "cnpj", "left"
    ).fillna({"qtde_socios": 0})
    return joined.select(
        "natureza_juridica", "position", "cnpj", "capital_social", "qtde_socios"
    )


def find_capital_outliers(
    companies: DataFrame, factor: int = 100, min_peers: int = 20
) -> DataFrame:
    """Return rows whose capital is at least ``factor`` times above or below their peer group's median.

    Peers share a size code and legal form. Only positive amounts are included, and groups with fewer than
    ``min_peers`` rows are skipped.
    """
    capital = F.col("capital_social")
    median = F.col("peer_median")
    amounts = companies.where(capital > 0).select("cnpj", *_PEER_GROUP_KEY, capital)
    ranked = rank_distinct_values(amounts, _PEER_GROUP_KEY, "capital_social").where(
        F.col("n_values") >= min_peers
    )
    medians = save(
        ranked.groupBy(*_PEER_GROUP_KEY).agg(
            discrete_percentile("capital_social", 50).alias("peer_median")
        )
    )
    direction = F.when(capital >= median * factor, "high").when(
        capital * factor <= median, "low"
    )
    comparison = balanced_join(
        amounts, medians, _PEER_GROUP_KEY, null_safe=True
    ).withColumn("direction", direction)
    return comparison.dropna(subset="direction").select(
        "cnpj", *_PEER_GROUP_KEY, capital, median, "direction"
    )
