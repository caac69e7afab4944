"""Find connected components and communities of companies. A partner in n companies adds n edges, never n squared."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.aggregates import sum_amounts
from firmlake.graphs.communities import detect_communities
from firmlake.graphs.components import connected_components, assign_group_ids
from firmlake.network.links import company_keys, ownership_edges, partner_memberships
from firmlake.operators.skew import (
    balanced_join,
    join_pair_attributes,
    with_group_aggregates,
)
from firmlake.scratch import MaterializedFrame, save

# Weights are integers, so that their sums do not depend on the order of addition.
_FULL_WEIGHT = 1_000_000
# Node ID prefixes that identify the node type.
_COMPANY, _PARTNER = "c", "p"


def find_economic_groups(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Assign each registered key to its connected component in the graph of shared partners and ownership.

    ``group_id`` is the group's smallest key. Unregistered keys are excluded from the graph.
    """
    keys = save(company_keys(companies))
    partner_edges = _get_shared_memberships(keys, partners).select(
        F.col("first_company").alias("a"), F.col("cnpj").alias("b")
    )
    owner_edges = join_pair_attributes(
        save(ownership_edges(partners)), keys.frame, "cnpj"
    )
    components = connected_components(
        partner_edges.unionByName(owner_edges)
    ).withColumnRenamed("node", "cnpj")
    return _add_singleton_groups(
        keys, assign_group_ids(components, "cnpj", "component", "group"), "group"
    )


def aggregate_by_group(groups: DataFrame, key_indicators: DataFrame) -> DataFrame:
    """Count the companies, targets and foreign-held companies in each multi-company group, and sum its capital."""
    members = groups.where(F.col("group_size") > 1).join(key_indicators, "cnpj")
    return members.groupBy("group_id").agg(
        F.count("*").alias("n_companies"),
        F.count_if("doc_alvo").alias("n_targets"),
        F.count_if("flag_socio_estrangeiro").alias("n_foreign"),
        sum_amounts(F.col("capital_social")).alias("total_capital"),
    )


def find_communities(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Assign each registered key to a connected community of companies that mostly share partners with each other.

    A few nominees and holding companies connect much of the registry into one economic group. Here each edge of a
    partner in n companies has weight 1 / (n - 1), which down-weights those hubs. ``community_id`` is the
    community's smallest key; a company that shares no partner forms a singleton community.
    """
    keys = save(company_keys(companies))
    edges = _get_shared_memberships(keys, partners).select(
        F.concat(F.lit(_COMPANY), "cnpj").alias("a"),
        F.concat(F.lit(_PARTNER), F.base64("partner")).alias("b"),
        F.ceil(_FULL_WEIGHT / (F.col("n_companies") - 1)).alias("weight"),
    )
    members = detect_communities(edges).where(F.col("node").startswith(_COMPANY))
    members = members.select(
        F.substr(F.col("node"), F.lit(2)).alias("cnpj"), "community"
    )
    return _add_singleton_groups(
        keys, assign_group_ids(members, "cnpj", "community", "community"), "community"
    )


def _get_shared_memberships(keys: MaterializedFrame, partners: DataFrame) -> DataFrame:
    """Return distinct memberships of partners in several registered companies, with company count and smallest key."""
    memberships = save(
        balanced_join(partner_memberships(partners), keys, "cnpj", "semi").distinct()
    )
    with_counts = with_group_aggregates(
        memberships, ["partner"], n_companies=F.count("*"), first_company=F.min("cnpj")
    )
    return with_counts.where(F.col("n_companies") > 1)


def _add_singleton_groups(
    keys: MaterializedFrame, members: DataFrame, prefix: str
) -> DataFrame:
    """Add each ungrouped key as a singleton group."""
    id_col = f"{prefix}_id"
    size_col = f"{prefix}_size"
    joined = keys.frame.join(members, "cnpj", "left")
    return joined.withColumns(
        {id_col: F.coalesce(id_col, "cnpj"), size_col: F.coalesce(size_col, F.lit(1))}
    )
