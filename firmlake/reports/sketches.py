"""Partner statistics computed from bounded-size sketches, without shuffling the partner table."""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from firmlake.registry import PARTNER_KEY

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def sketch_entry_years(partners: DataFrame) -> DataFrame:
    """Compute the exact row count and mergeable HyperLogLog sketches of partners and companies per entry year."""
    valid_partners = partners.dropna(subset=["cnpj", "nome_socio", "entered_on"])
    return valid_partners.groupBy(F.year("entered_on").alias("entry_year")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(_partner_fingerprint(), SKETCH_BITS).alias("partner_sketch"),
        F.hll_sketch_agg(F.xxhash64("cnpj"), SKETCH_BITS).alias("company_sketch"),
    )


def estimate_distinct(year_sketches: DataFrame) -> DataFrame:
    """Estimate distinct partner and company counts per year, plus the cumulative distinct partner count."""
    # An unpartitioned window is safe here because the input has only one row per four-digit year.
    cumulative_sketch = F.hll_union_agg("partner_sketch").over(
        Window.orderBy("entry_year")
    )
    return year_sketches.select(
        "entry_year",
        "n_rows",
        F.hll_sketch_estimate("partner_sketch").alias("n_partners"),
        F.hll_sketch_estimate("company_sketch").alias("n_companies"),
        F.hll_sketch_estimate(cumulative_sketch).alias("n_partners_to_date"),
    )


def find_frequent_partners(
    partners: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Return exactly the partners appearing in at least ``1 / inverse_support`` of named rows, with exact counts.

    A frequent-items pass yields at most ``2 * inverse_support`` candidates with no false negatives.
    A second scan counts only those candidates.
    """
    named_partners = partners.dropna(subset="nome_socio").select(
        *PARTNER_KEY, _partner_fingerprint().alias("fingerprint")
    )
    observation = Observation()
    observed = named_partners.observe(observation, F.count("*").alias("n_rows"))
    (candidates,) = observed.freqItems(
        ["fingerprint"], support=1 / (2 * inverse_support)
    ).collect()[0]
    counts = (
        named_partners.where(F.col("fingerprint").isin(candidates))
        .groupBy(*PARTNER_KEY)
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.where(F.col("n_rows") * inverse_support >= observation.get["n_rows"])


def _partner_fingerprint() -> Column:
    return F.xxhash64(*PARTNER_KEY)
