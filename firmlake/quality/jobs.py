"""Job entry points that run data quality checks on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.relational import apply_layout
from firmlake.plans.warehouse import Warehouse
from firmlake.quality.deliveries import audit_feed, measure_drift
from firmlake.quality.keys import (
    find_duplicate_keys,
    find_orphan_keys,
    measure_key_repair_impact,
    reconcile_layers,
    recount_distinct_partners,
)
from firmlake.quality.landing import audit_archives, ingest_with_quarantine
from firmlake.quality.master import store_company_master
from firmlake.quality.values import (
    check_corporate_documents,
    find_conversion_losses,
    find_unknown_codes,
    profile_columns,
)
from firmlake.registry import COMPANIES, DATASETS, PARTNERS
from firmlake.sources.extracts import Extracts

# Low-cardinality code fields, whose distributions should be stable across releases.
CODED_FIELDS = {
    COMPANIES: ("natureza_juridica", "qualificacao_responsavel", "cod_porte"),
    PARTNERS: ("tipo_socio", "codigo_qualificacao_socio", "pais", "age_band"),
}


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each downloaded archive can be extracted, what it contains and whether it is a duplicate."""
    return audit_archives(Extracts(spark, data_dir).table("landed_archives"))


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load valid lines into bronze, and return the malformed ones with their source and rejection reason."""
    lines = Extracts(spark, data_dir).table("landed_lines")
    return ingest_with_quarantine(Warehouse.at(spark, warehouse_dir), lines).read()


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every bronze column: null count, distinct count, value lengths and most frequent value."""
    extracts = Extracts(spark, data_dir)
    return profile_columns(
        {dataset.name: extracts.bronze(dataset) for dataset in DATASETS}
    )


def release_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each coded field's distribution drift since the prior release, to catch a broken release early."""
    extracts = Extracts(spark, data_dir)
    drift_reports = []
    for dataset, fields in CODED_FIELDS.items():
        prior = apply_layout(extracts.prior_bronze(dataset), dataset.text_layout)
        drift_reports.append(
            measure_drift(
                prior,
                apply_layout(extracts.bronze(dataset), dataset.text_layout),
                fields,
            )
        )
    return DataFrame.unionByName(*drift_reports)


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published, redelivered and late changes per feed and day."""
    extracts = Extracts(spark, data_dir)
    audits = {dataset.name: audit_feed(extracts.feed(dataset)) for dataset in DATASETS}
    return DataFrame.unionByName(
        *(
            audit.select(F.lit(name).alias("dataset"), "*")
            for name, audit in audits.items()
        )
    )


def conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that fail type conversion and become null in silver."""
    extracts = Extracts(spark, data_dir)
    return find_conversion_losses(
        {dataset: extracts.bronze(dataset) for dataset in DATASETS}
    )


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of legal form, role and country codes that are missing from the lookup tables."""
    extracts = Extracts(spark, data_dir)
    return find_unknown_codes(
        extracts.companies(), extracts.partners(), extracts.codes()
    )


def corporate_document_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each corporate partner's registration number: format, check digits and referenced company."""
    extracts = Extracts(spark, data_dir)
    return check_corporate_documents(extracts.companies(), extracts.partners())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many partner rows are counted in gold and why the rest are excluded."""
    extracts = Extracts(spark, data_dir)
    return reconcile_layers(extracts.companies(), extracts.partners())


def duplicate_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the company keys that are duplicated in gold, and whether their rows conflict."""
    return find_duplicate_keys(
        apply_layout(
            Extracts(spark, data_dir).table("raw_companies"), COMPANIES.text_layout
        )
    )


def orphan_partner_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the partner keys with no matching company, and whether trimming and zero-padding would produce a match."""
    extracts = Extracts(spark, data_dir)
    return find_orphan_keys(extracts.companies(), extracts.partners())


def key_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies with incorrect gold rows due to missing zeros or extra spaces in company or partner keys."""
    extracts = Extracts(spark, data_dir)
    return measure_key_repair_impact(extracts.companies(), extracts.partners())


def distinct_partner_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies with double-counted partners, and whether they are targets only because of the duplicates."""
    extracts = Extracts(spark, data_dir)
    return recount_distinct_partners(extracts.companies(), extracts.partners())


def clean_company_master(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one cleaned row per repaired company key, and quarantine rows whose key cannot be repaired."""
    bronze = Extracts(spark, data_dir).bronze(COMPANIES)
    return store_company_master(Warehouse.at(spark, warehouse_dir), bronze).read()
