"""Companies linked directly through shared partners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.network.links import partner_memberships
from firmlake.operators.pairs import pairs_sharing_signature
from firmlake.operators.skew import (
    balanced_join,
    join_pair_attributes,
    with_group_aggregates,
)
from firmlake.scratch import save


def find_sister_pairs(partners: DataFrame) -> DataFrame:
    """Return company key pairs that share at least two partners, with the shared count and the Jaccard index.

    Prefix filtering keeps the result exact while avoiding a pair explosion on high-frequency partners. Partners
    are ranked by company count, and each company's most frequent partner is excluded from candidate generation.
    Of two or more shared partners, only the most frequent can have been excluded by either company, so the rest
    still generate every qualifying pair. The excluded partner is then looked up for each candidate pair.
    """
    memberships = save(partner_memberships(partners).distinct())
    ranked = save(
        with_group_aggregates(memberships, ["partner"], n_companies=F.count("*"))
    )
    memberships.discard()
    rank = F.struct("n_companies", "partner")
    is_shared = F.col("n_companies") > 1
    companies = ranked.frame.groupBy("cnpj").agg(
        F.count("*").alias("n_partners"),
        F.max(rank).alias("busiest"),
        F.count_if(is_shared).alias("n_shared"),
    )
    companies = save(companies.where(F.col("n_shared") > 1).drop("n_shared")).frame

    shared_memberships = ranked.frame.where(is_shared)
    prefix = balanced_join(shared_memberships, companies, "cnpj").where(
        rank < F.col("busiest")
    )
    matches = pairs_sharing_signature(
        prefix.select(F.col("partner").alias("signature"), F.col("cnpj").alias("item"))
    )
    pairs = join_pair_attributes(
        save(matches.groupBy("a", "b").agg(F.count("*").alias("n_kept"))),
        companies,
        "cnpj",
    )

    # Only the less frequent of the two excluded partners can also belong to the other company.
    other_cnpj = F.when(F.col("busiest_a") <= F.col("busiest_b"), F.col("b")).otherwise(
        F.col("a")
    )
    pairs = save(
        pairs.withColumns(
            {
                "cnpj": other_cnpj,
                "partner": F.least("busiest_a", "busiest_b")["partner"],
            }
        )
    )
    membership_lookup = shared_memberships.select(
        "cnpj", "partner", F.lit(1).alias("n_set_aside")
    )
    n_shared = F.col("n_kept") + F.coalesce("n_set_aside", F.lit(0))
    return (
        balanced_join(pairs, membership_lookup, ["cnpj", "partner"], "left")
        .where(n_shared > 1)
        .select(
            "a",
            "b",
            n_shared,
            n_shared / (F.col("n_partners_a") + F.col("n_partners_b") - n_shared),
        )
        .toDF("cnpj_a", "cnpj_b", "n_shared", "jaccard")
    )


def find_referrals(key_indicators: DataFrame, partners: DataFrame) -> DataFrame:
    """Return registered non-target keys that share a partner with a target, along with the smallest such target key.

    Aggregating each partner to its smallest target key first avoids generating company pairs.
    """
    memberships = save(
        balanced_join(
            partner_memberships(partners),
            key_indicators.select("cnpj", "doc_alvo"),
            "cnpj",
        ).distinct()
    )
    linked = with_group_aggregates(
        memberships,
        ["partner"],
        first_target=F.min(F.when(F.col("doc_alvo"), F.col("cnpj"))),
    )
    by_company = linked.where(
        ~F.col("doc_alvo") & F.col("first_target").isNotNull()
    ).groupBy("cnpj")
    return by_company.agg(
        F.count("*").alias("n_link_partners"),
        F.min("first_target").alias("first_target"),
    )
