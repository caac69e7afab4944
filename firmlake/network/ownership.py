"""Corporate ownership chains of any depth, including cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.graphs.components import assign_group_ids
from firmlake.graphs.cycles import find_cyclic_components
from firmlake.graphs.reachability import LabelRetention, propagate_labels
from firmlake.graphs.scores import solve_scores
from firmlake.network.links import company_keys, ownership_edges
from firmlake.operators.skew import balanced_join
from firmlake.registry import FOREIGN, LARGER
from firmlake.scratch import save


def find_subsidiary_targets(
    companies: DataFrame, partners: DataFrame, key_indicators: DataFrame
) -> DataFrame:
    """Return targets directly owned by companies above the small size class, with those owners' count and lowest key."""
    large_companies = (
        companies.where(F.col("cod_porte") == LARGER)
        .select(F.col("cnpj").alias("a"))
        .distinct()
    )
    by_subsidiary = balanced_join(
        save(ownership_edges(partners)), large_companies, "a"
    ).groupBy(F.col("b").alias("cnpj"))
    subsidiaries = by_subsidiary.agg(
        F.count("*").alias("n_large_owners"), F.min("a").alias("first_large_owner")
    )
    return subsidiaries.join(key_indicators.where("doc_alvo"), "cnpj", "semi")


def find_top_owners(partners: DataFrame) -> DataFrame:
    """Pair each company with every ultimate owner (an ancestor with no owner) and the shortest-path ``depth``."""
    edges = save(ownership_edges(partners)).frame
    roots = (
        _compute_degrees(edges)
        .where(F.col("n_owners") == 0)
        .select("node", F.col("node").alias("label"))
    )
    reachable = propagate_labels(edges, roots, LabelRetention.EVERY).where(
        F.col("hops") > 0
    )
    return reachable.select("node", "label", F.col("hops").cast("int")).toDF(
        "cnpj", "top_owner", "depth"
    )


def trace_foreign_holdings(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """For each registered key, find the nearest direct or indirect owner that has a foreign partner.

    ``distance`` is 0 if the company itself has a foreign partner and null if there is no such owner. Ties are
    broken by the smallest ``via_cnpj``.
    """
    sources = (
        partners.where(F.col("tipo_socio") == FOREIGN)
        .select("cnpj")
        .dropna()
        .distinct()
    )
    seeds = sources.select(F.col("cnpj").alias("node"), F.col("cnpj").alias("label"))
    reachable = propagate_labels(
        ownership_edges(partners), seeds, LabelRetention.NEAREST
    )
    nearest = reachable.select("node", F.col("hops").cast("int"), "label").toDF(
        "cnpj", "distance", "via_cnpj"
    )
    return company_keys(companies).join(nearest, "cnpj", "left")


def find_rings(partners: DataFrame) -> DataFrame:
    """Return the companies in ownership cycles, grouped into rings (strongly connected components)."""
    members = find_cyclic_components(ownership_edges(partners)).withColumnRenamed(
        "node", "cnpj"
    )
    return assign_group_ids(members, "cnpj", "component", "ring")


def score_influence(partners: DataFrame, base_score: float = 0.15) -> DataFrame:
    """Compute a PageRank-style influence score for every company in the ownership graph.

    Each company starts with ``base_score``. A fraction ``1 - base_score`` of its total score also propagates
    to its owners, split equally among them.
    """
    edges = save(ownership_edges(partners))
    degrees = save(_compute_degrees(edges.frame)).frame
    weights = degrees.select(
        F.col("node").alias("b"),
        F.try_divide(F.lit(1 - base_score), "n_owners").alias("weight"),
    )
    scores = solve_scores(
        balanced_join(edges, weights, "b"),
        degrees.select("node", F.lit(base_score).alias("score")),
    )
    return degrees.join(scores, "node").toDF("cnpj", "n_owned", "n_owners", "influence")


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.posexplode(F.array("a", "b")).alias("end", "node"))
    is_owner = F.col("end") == 0
    return endpoints.groupBy("node").agg(
        F.count_if(is_owner).alias("n_owned"), F.count_if(~is_owner).alias("n_owners")
    )
