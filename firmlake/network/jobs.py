"""Jobs that run the network analyses on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.network.beneficiaries import find_beneficial_owners
from firmlake.network.groups import (
    find_communities,
    find_economic_groups,
    aggregate_by_group,
)
from firmlake.network.ownership import (
    find_rings,
    find_subsidiary_targets,
    find_top_owners,
    score_influence,
    trace_foreign_holdings,
)
from firmlake.network.sisters import find_referrals, find_sister_pairs
from firmlake.plans.gold import indicators_by_key
from firmlake.sources.extracts import Extracts


def shared_partner_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of sister companies, which share two or more partners, along with their partner overlap."""
    return find_sister_pairs(Extracts(spark, data_dir).partners())


def target_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List referral candidates: non-target companies that share a partner with a target."""
    extracts = Extracts(spark, data_dir)
    partners = extracts.partners()
    return find_referrals(indicators_by_key(extracts.companies(), partners), partners)


def economic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each company to an economic group: all companies connected to it by shared partners or ownership."""
    extracts = Extracts(spark, data_dir)
    return find_economic_groups(extracts.companies(), extracts.partners())


def group_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gold-layer indicators by economic group, so that related targets can be approached as one customer."""
    extracts = Extracts(spark, data_dir)
    companies = extracts.companies()
    partners = extracts.partners()
    return aggregate_by_group(
        find_economic_groups(companies, partners),
        indicators_by_key(companies, partners),
    )


def business_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each company to a densely connected community, cutting the weak ties that inflate economic groups."""
    extracts = Extracts(spark, data_dir)
    return find_communities(extracts.companies(), extracts.partners())


def subsidiary_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the targets that are subsidiaries of a larger company rather than independent small businesses."""
    extracts = Extracts(spark, data_dir)
    companies = extracts.companies()
    partners = extracts.partners()
    return find_subsidiary_targets(
        companies, partners, indicators_by_key(companies, partners)
    )


def ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each subsidiary with its ultimate parents, the root companies of its ownership chains."""
    return find_top_owners(Extracts(spark, data_dir).partners())


def indirect_foreign_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's depth, in ownership links, below a company with a foreign partner."""
    extracts = Extracts(spark, data_dir)
    return trace_foreign_holdings(extracts.companies(), extracts.partners())


def ownership_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies that are part of an ownership cycle."""
    return find_rings(Extracts(spark, data_dir).partners())


def ownership_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each company's influence from its direct and indirect holdings."""
    return score_influence(Extracts(spark, data_dir).partners())


def beneficial_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the people and foreign partners who hold at least 25% of a company, directly or indirectly."""
    return find_beneficial_owners(Extracts(spark, data_dir).partners())
