"""Derive ownership edges and partner memberships from partner records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.identifiers import registration_key
from firmlake.registry import CORPORATE, PARTNERSHIP_KEY, UNKNOWN_DOCUMENT


def ownership_edges(partners: DataFrame) -> DataFrame:
    """Return distinct edges from owner ``a`` (a corporate partner with a 14-digit number) to another company ``b``."""
    corporate_partners = partners.where(F.col("tipo_socio") == CORPORATE)
    edges = corporate_partners.select(
        registration_key(F.col("documento_socio")).alias("a"), F.col("cnpj").alias("b")
    )
    return edges.where(F.col("a") != F.col("b")).distinct()


def partner_memberships(partners: DataFrame) -> DataFrame:
    """Return (``cnpj``, ``partner``) rows, including duplicates, for partners identifiable across companies.

    A partner needs a name and a known document to be identifiable. ``partner`` is a 128-bit hash of the two, which
    is far cheaper to shuffle than names that can be thousands of characters long.
    """
    identifiable = partners.dropna(subset=list(PARTNERSHIP_KEY)).where(
        F.col("documento_socio") != UNKNOWN_DOCUMENT
    )
    natural_key = F.concat_ws(
        ":", F.length("documento_socio"), "documento_socio", "nome_socio"
    )
    return identifiable.select("cnpj", F.unhex(F.md5(natural_key)).alias("partner"))


def company_keys(companies: DataFrame) -> DataFrame:
    """Return the distinct non-null keys of the registered companies."""
    return companies.select("cnpj").dropna().distinct()
