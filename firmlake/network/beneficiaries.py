"""Compute beneficial ownership: each person's share of a company, held directly or through other companies.

Each company is a linear combination of terms, each a ``share`` held by an ``owner`` company or a person. Owners are
resolved by substituting in their own terms, which halves every chain per iteration. Cycles collapse into self-loops,
which are removed by rescaling. Only companies that own others are iterated; one final substitution resolves the rest.

Two rules prevent a widely held owner from producing a cross product of its holders and holdings. Its substitution is
deferred until few of its terms are companies. It also propagates only its major individual holders, plus an anonymous
residual term (the slack) that bounds the share pruned from any one person. People whose result is uncertain given that
error bound are recomputed without pruning.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.aggregates import sum_where
from firmlake.functions.identifiers import registration_key
from firmlake.operators.skew import balanced_join, find_hot_keys, with_group_aggregates
from firmlake.registry import CORPORATE, FOREIGN, PARTNER_KEY, PARTNERSHIP_KEY, PERSON
from firmlake.scratch import MaterializedFrame, save

SHARE_TOLERANCE = 1e-5

_STAKE_KEY = ("cnpj", "owner", *PARTNER_KEY)
_SUBSTITUTION_OWNER_LIMIT = 16
# Intercompany shares this small are below the rounding error of the other terms and can be dropped.
_EPSILON = 1e-16


def find_beneficial_owners(
    partners: DataFrame, threshold: float = 0.25, crowd: int = 128
) -> DataFrame:
    """Return the people and foreign partners whose ``share`` of each ``cnpj`` reaches the threshold.

    The registry does not record stakes, so a company's distinct holders get equal shares. A share is summed over all
    ownership paths, including cycles, to within the relative ``SHARE_TOLERANCE``; an owner without holders propagates
    nothing. Each owner initially propagates at most about ``crowd`` people, which affects cost but not the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be a share above 0 and up to 1")
    stakes = save(_direct_stakes(partners))
    min_share = threshold * (1 - SHARE_TOLERANCE)
    share = F.col("share")
    shares = _resolve_indirect_stakes(stakes, crowd)
    # Retry with less pruning while the residual is so large that a fully pruned person might reach the threshold.
    while shares.metrics["slack"] > min_share / 2:
        shares.discard()
        crowd *= 8
        shares = _resolve_indirect_stakes(stakes, crowd)

    candidates = shares.frame.where(
        _is_person() & (share >= min_share - shares.metrics["slack"])
    )
    residuals = shares.frame.where(
        _is_residual() & (share > min_share * SHARE_TOLERANCE / 2)
    ).select("cnpj", share.alias("slack"))
    uncertain_shares = candidates.join(residuals, "cnpj").where(
        share + F.col("slack") >= min_share
    )
    uncertain_partners = save(uncertain_shares.select(*PARTNER_KEY).distinct())
    if uncertain_partners.n_rows:
        stakes_to_recompute = balanced_join(
            stakes, uncertain_partners, PARTNER_KEY, "semi", null_safe=True
        )
        exact_shares = _resolve_indirect_stakes(
            save(stakes_to_recompute.unionByName(stakes.frame.dropna(subset="owner"))),
            math.inf,
        )
        certain_shares = balanced_join(
            candidates, uncertain_partners, PARTNER_KEY, "anti", null_safe=True
        )
        candidates = certain_shares.unionByName(exact_shares.frame.where(_is_person()))
    return candidates.where(share >= min_share).select(*PARTNERSHIP_KEY, "share")


def _direct_stakes(partners: DataFrame) -> DataFrame:
    partner_type = F.col("tipo_socio")
    owner = F.when(
        partner_type == CORPORATE, registration_key(F.col("documento_socio"))
    ).alias("owner")
    person_cols = (
        F.when(partner_type.isin(PERSON, FOREIGN), F.col(name)).alias(name)
        for name in PARTNER_KEY
    )
    holders = (
        partners.dropna(subset="cnpj")
        .select("cnpj", owner, *person_cols)
        .where(_is_intercompany_stake() | _is_person())
    )
    with_counts = with_group_aggregates(
        save(holders.distinct()), ["cnpj"], n_holders=F.count("*")
    )
    return with_counts.select(*_STAKE_KEY, (1 / F.col("n_holders")).alias("share"))


def _resolve_indirect_stakes(
    stakes: MaterializedFrame, crowd: float
) -> MaterializedFrame:
    """Resolve each company to individual and residual shares. The ``slack`` metric holds the maximum residual."""
    owners = save(stakes.frame.select(F.col("owner").alias("cnpj")).dropna().distinct())
    # Seed every owner with a zero residual, so that even an owner without holders has a term to substitute.
    zero_residuals = owners.frame.withColumn("share", F.lit(0.0))
    terms = save(
        balanced_join(stakes, owners, "cnpj", "semi").unionByName(
            zero_residuals, allowMissingColumns=True
        )
    )
    owners.discard()
    convergence_metrics = {
        "n_links": F.count_if(_is_intercompany_stake()),
        "n_gains": F.count_if(F.isnull("owner") & F.col("has_grown")),
        "n_waiting": F.count_if(_is_intercompany_stake() & F.col("has_waited")),
    }
    max_owners = _SUBSTITUTION_OWNER_LIMIT
    while True:
        next_terms = save(
            _apply_substitutions(
                terms, _select_substitutions(terms, max_owners, crowd)
            ),
            **convergence_metrics,
        )
        terms.discard()
        terms = next_terms
        # If no share grew and no substitution was deferred, the remaining edges are in cycles that no person holds.
        if not terms.metrics["n_links"] or not (
            terms.metrics["n_gains"] or terms.metrics["n_waiting"]
        ):
            break
        if not terms.metrics["n_gains"]:
            max_owners *= 4

    resolved = _select_substitutions(terms, math.inf, crowd).where(F.isnull("owner"))
    shares = save(
        _apply_substitutions(stakes, resolved),
        slack=F.zeroifnull(F.max(F.when(_is_residual(), F.col("share")))),
    )
    terms.discard()
    return shares


def _select_substitutions(
    terms: MaterializedFrame, max_owners: float, crowd: float
) -> DataFrame:
    """Return the substitution terms for companies with at most ``max_owners`` corporate owners."""
    share = F.col("share")
    is_minor_holder = _is_person() & (share < 1 / crowd)
    is_widely_held = F.count_if(_is_person()) > crowd
    max_pruned_share = F.zeroifnull(
        F.when(is_widely_held, F.max(F.when(is_minor_holder, share)))
    )
    summaries = terms.frame.groupBy("cnpj").agg(
        F.count_if(_is_intercompany_stake()).alias("n_owners"),
        is_widely_held.alias("is_crowded"),
        (sum_where(_is_residual(), share) + max_pruned_share).alias("slack"),
        (1 - sum_where(F.col("owner") == F.col("cnpj"), share)).alias("held_by_others"),
    )
    eligible_companies = summaries.where(F.col("n_owners") <= max_owners)
    eligible_terms = balanced_join(terms, eligible_companies, "cnpj").where(
        F.isnull("owner") | _is_intercompany_stake()
    )
    scaled_share = F.try_divide(
        F.when(_is_residual(), F.col("slack")).otherwise(share), "held_by_others"
    )
    return eligible_terms.where(~(is_minor_holder & F.col("is_crowded"))).select(
        *_STAKE_KEY, F.zeroifnull(scaled_share).alias("share")
    )


def _apply_substitutions(
    terms: MaterializedFrame, substitutions: DataFrame
) -> DataFrame:
    """Replace each intercompany stake with its owner's substitution terms, if any, scaled by the stake's share."""
    share = F.col("share")
    substitution_share = F.col("part")
    edges = terms.frame.where(_is_intercompany_stake()).select(
        "cnpj", F.col("owner").alias("via"), "share"
    )
    substitutions = substitutions.withColumnsRenamed({"cnpj": "via", "share": "part"})
    substituted = balanced_join(
        edges, substitutions, "via", "left", hot=find_hot_keys(terms, ["owner"])
    ).select(
        "cnpj",
        F.when(substitution_share.isNull(), F.col("via"))
        .otherwise(F.col("owner"))
        .alias("owner"),
        *PARTNER_KEY,
        F.coalesce(share * substitution_share, share).alias("share"),
        (substitution_share > 0).alias("has_grown"),
        substitution_share.isNull().alias("has_waited"),
    )
    combined = (
        terms.frame.where(~_is_intercompany_stake())
        .select(*_STAKE_KEY, "share")
        .unionByName(substituted, allowMissingColumns=True)
    )
    flags = (F.bool_or(name).alias(name) for name in ("has_grown", "has_waited"))
    return (
        combined.groupBy(*_STAKE_KEY)
        .agg(F.sum(share).alias("share"), *flags)
        .where(~_is_intercompany_stake() | (share > _EPSILON))
    )


def _is_intercompany_stake() -> Column:
    return F.isnotnull("owner") & (F.col("owner") != F.col("cnpj"))


def _is_person() -> Column:
    return F.isnotnull("nome_socio")


def _is_residual() -> Column:
    return F.isnull("owner") & F.isnull("nome_socio")
