"""Reports on the gold indicators: cube totals, threshold sensitivity, target dates and an audit sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.operators.ordering import top_n_per_group
from firmlake.operators.quantiles import percentile_position
from firmlake.plans.gold import DEFAULT_RULES, GOLD_COLUMNS, BusinessRules
from firmlake.scratch import save

# Cube level labels, indexed by grouping id: size code and legal form, either one alone, or the grand total.
_CUBE_LEVELS = ["size_form", "size", "form", "all"]

_STRATUM_COLUMNS = ("flag_socio_estrangeiro", "doc_alvo")
_BUCKET_HEX_DIGITS = 4


def cube_indicators(indicators: DataFrame) -> DataFrame:
    """Aggregate company indicators by size code and legal form, by each dimension alone, and overall."""
    measures = {
        "n_companies": F.count("*"),
        "n_partners": F.sum("qtde_socios"),
        "n_foreign": F.count_if("flag_socio_estrangeiro"),
        "n_targets": F.count_if("doc_alvo"),
    }
    dimensions = ("cod_porte", "natureza_juridica")
    # The cube expands each input row into four, so pre-aggregate to the finest grain first.
    pre_aggregated = indicators.groupBy(*dimensions).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    level = F.lit(_CUBE_LEVELS)[F.grouping_id().cast("int")]
    cube = pre_aggregated.cube(*dimensions).agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in measures)
    )
    target_share = F.col("n_targets") / F.col("n_companies")
    return cube.select(
        "level", *dimensions, *measures, target_share.alias("target_share")
    )


def sweep_thresholds(indicators: DataFrame) -> DataFrame:
    """Count the targets that each combination of size code and partner count threshold would produce."""
    histogram = indicators.groupBy("cod_porte", "qtde_socios").agg(
        F.count("*").alias("n_companies")
    )
    # N partner rows yield fewer than sqrt(2N) + 1 distinct counts, so the window partitions stay small.
    size_window = Window.partitionBy("cod_porte")
    n_above = F.sum("n_companies").over(
        size_window.orderBy(F.desc("qtde_socios"))
    ) - F.col("n_companies")
    return histogram.withColumns(
        {
            "n_above": n_above,
            "share_above": n_above / F.sum("n_companies").over(size_window),
        }
    )


def compute_target_dates(
    companies: DataFrame, partners: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the date on which each target key exceeded the partner threshold, and its latest partner entry date.

    Only valid dates of partners with a non-null name are used, so ``target_since`` is null if there are too few.
    """
    named = partners.dropna(subset=["cnpj", "nome_socio"]).select("cnpj", "entered_on")
    counts = named.groupBy("cnpj").agg(
        F.count("*").alias("qtde_socios"), F.max("entered_on").alias("last_entry")
    )
    target_size_keys = (
        companies.where(rules.has_target_size()).select("cnpj").distinct()
    )
    targets = counts.where(F.col("qtde_socios") > rules.more_than).join(
        target_size_keys, "cnpj"
    )

    qualifying_rank = rules.more_than + 1
    earliest = top_n_per_group(
        named.dropna(), ["cnpj"], ["entered_on"], qualifying_rank
    )
    qualifying = earliest.where(F.col("position") == qualifying_rank).withColumnRenamed(
        "entered_on", "target_since"
    )
    return targets.join(qualifying, "cnpj", "left").select(
        "cnpj", "qtde_socios", "target_since", "last_entry"
    )


def draw_audit_sample(key_indicators: DataFrame, percent: int = 1) -> DataFrame:
    """Draw a deterministic sample stratified by the two flags: the lowest ``percent`` of keys by SHA-256, rounded up.

    Hashes are uniformly distributed, so their prefixes split a stratum into even buckets. Cumulative bucket
    counts identify the buckets that contain sampled rows, and only those are sorted, each independently.
    """
    digest = F.sha2("cnpj", 256)
    population = save(
        key_indicators.select(
            *GOLD_COLUMNS, digest.substr(1, _BUCKET_HEX_DIGITS).alias("bucket")
        )
    ).frame

    stratum_window = Window.partitionBy(*_STRATUM_COLUMNS)
    quota = percentile_position(F.col("stratum_size"), percent)
    buckets = population.groupBy(*_STRATUM_COLUMNS, "bucket").count()
    buckets = buckets.withColumn("stratum_size", F.sum("count").over(stratum_window))
    buckets = buckets.withColumn(
        "n_before",
        F.sum("count").over(stratum_window.orderBy("bucket")) - F.col("count"),
    )
    # The broadcast is bounded by four strata of 16^4 buckets, regardless of the number of companies.
    candidates = population.join(
        F.broadcast(buckets.where(F.col("n_before") < quota)),
        [*_STRATUM_COLUMNS, "bucket"],
    )

    position = F.col("n_before") + F.row_number().over(
        Window.partitionBy(*_STRATUM_COLUMNS, "bucket").orderBy(digest)
    )
    sample = candidates.withColumn("position", position).where(
        F.col("position") <= quota
    )
    return sample.select(*GOLD_COLUMNS, "stratum_size")
