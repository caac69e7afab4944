"""Anonymize people in a retained release who are no longer partners of any company.

Their rows are kept with a placeholder name and a null document, so gold built from the release is unaffected.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from firmlake.operators.lookup import sort_partitions_by_key
from firmlake.operators.skew import balanced_join, find_hot_keys, fits_broadcast
from firmlake.registry import FOREIGN, PARTNER_KEY, PARTNERS, PARTNERSHIP_KEY, PERSON
from firmlake.scratch import MaterializedFrame, save
from firmlake.sources.tables import Table

ERASED_NAME = "ERASED"

_BRONZE_KEY = [
    field.source for field in PARTNERS.full_layout if field.name in PARTNERSHIP_KEY
]

log = logging.getLogger(__name__)


def find_former_partners(retained: DataFrame, current: DataFrame) -> DataFrame:
    """Return the names and documents of individual and foreign partners in ``retained`` but not in ``current``."""
    is_erasable = F.col("tipo_socio").isin(PERSON, FOREIGN) & ~_is_erased(*PARTNER_KEY)
    candidates = retained.where(is_erasable).select(
        *PARTNER_KEY, F.lit(False).alias("is_current")
    )
    combined = candidates.union(current.select(*PARTNER_KEY, F.lit(True))).dropna(
        subset="nome_socio"
    )
    partners = combined.groupBy(*PARTNER_KEY).agg(
        F.bool_or("is_current").alias("is_current")
    )
    return partners.where(~F.col("is_current")).select(*PARTNER_KEY)


def erase_former_partner_data(
    bronze: Table, silver: Table, current: DataFrame, audit: Table
) -> list[str]:
    """Anonymize former partners in bronze and silver, and record each layer's affected row count in ``audit``.

    Each table is updated atomically. Silver determines whom to erase and is updated last, so a failed call can be
    safely retried.

    After both updates, earlier versions written through these ``Table`` objects are deleted. Directories from other
    runs are never deleted: their paths are returned, and the erasure is incomplete until their owner deletes them.
    """
    former_partners = save(find_former_partners(silver.read(), current))
    try:
        hot_keys = _find_shared_hot_keys(bronze, silver, former_partners)
        for layer, table, key in (
            ("bronze", bronze, _BRONZE_KEY),
            ("silver", silver, PARTNERSHIP_KEY),
        ):
            n_erased = _anonymize_table(table, key, former_partners, hot_keys)
            _append_audit_entry(
                audit, layer=layer, version=table.version(), n_erased_rows=n_erased
            )
    finally:
        former_partners.discard()
    remaining_dirs = [*bronze.discard_own_history(), *silver.discard_own_history()]
    if remaining_dirs:
        log.warning(
            "The erasure is not complete until these folders of earlier runs are removed: %s",
            ", ".join(remaining_dirs),
        )
    return remaining_dirs


def _find_shared_hot_keys(
    bronze: Table, silver: Table, former_partners: MaterializedFrame
) -> list[int] | None:
    """Detect hot keys once for both layers, unless the join can broadcast or a failure left the layers out of sync."""
    if (
        fits_broadcast(silver.spark, former_partners.n_bytes)
        or bronze.version() != silver.version()
    ):
        return None
    return find_hot_keys(silver.read(), PARTNER_KEY)


def _anonymize_table(
    table: Table,
    key: Sequence[str],
    former_partners: MaterializedFrame,
    hot_keys: Sequence[int] | None,
) -> int:
    """Rewrite a table with former partners anonymized and return the affected row count, observed in the same pass."""
    company_col, name_col, document_col = key
    original = table.read()
    former_flags = former_partners.select(
        F.col("nome_socio").alias(name_col),
        F.col("documento_socio").alias(document_col),
        F.lit(True).alias("is_former"),
    )
    flagged = balanced_join(
        original,
        former_flags,
        [name_col, document_col],
        "left",
        null_safe=True,
        hot=hot_keys,
    )
    observation = Observation()
    flagged = flagged.observe(observation, F.count("is_former").alias("n_erased"))
    masked_cols = {
        name_col: F.when(F.col("is_former"), ERASED_NAME).otherwise(F.col(name_col)),
        document_col: F.when(F.isnull("is_former"), F.col(document_col)),
    }
    table.replace(
        sort_partitions_by_key(
            flagged.withColumns(masked_cols).select(*original.columns), company_col
        )
    )
    return observation.get["n_erased"]


def _append_audit_entry(
    audit: Table, layer: str, version: int, n_erased_rows: int
) -> None:
    entry = audit.spark.range(0, 1, numPartitions=1).select(
        F.lit(layer).alias("layer"),
        F.lit(version).alias("version"),
        F.lit(n_erased_rows).cast("bigint").alias("n_erased_rows"),
        F.current_timestamp().alias("erased_at"),
    )
    audit.replace(audit.read().unionByName(entry) if audit.exists() else entry)


def _is_erased(name_col: str, document_col: str) -> Column:
    return (F.col(name_col) == ERASED_NAME) & F.isnull(document_col)
