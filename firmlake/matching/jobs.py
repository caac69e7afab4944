"""Name matching jobs that run on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.matching.identities import resolve_identities
from firmlake.matching.names import find_name_variants, find_similar_names
from firmlake.matching.search import search_companies, find_unmatched_owner_names
from firmlake.sources.extracts import Extracts


def partner_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely spelling variants of a person's name: same masked document and at most two edits apart."""
    return find_name_variants(Extracts(spark, data_dir).partners())


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate company names that may be duplicate registrations or imitations."""
    return find_similar_names(Extracts(spark, data_dir).companies())


def resolve_partner_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every partner mention in either release to one id per real-world partner."""
    extracts = Extracts(spark, data_dir)
    return resolve_identities(extracts.prior_partners(), extracts.partners())


def match_owners_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match corporate partners to companies by name when their registration number has no match."""
    extracts = Extracts(spark, data_dir)
    return search_companies(
        find_unmatched_owner_names(extracts.companies(), extracts.partners()),
        extracts.companies(),
    )
