"""Near-duplicate detection for partner and company names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.text import fold_name
from firmlake.matching.edits import find_fuzzy_name_pairs
from firmlake.matching.minhash import MIN_SIMILARITY, find_candidate_pairs
from firmlake.matching.trigrams import trigram_similarity
from firmlake.operators.skew import join_pair_attributes
from firmlake.registry import PERSON, UNKNOWN_DOCUMENT
from firmlake.scratch import save


def find_name_variants(partners: DataFrame) -> DataFrame:
    """Find pairs of person names that share a masked document and are at most two edits apart once normalised."""
    persons = partners.where(
        (F.col("tipo_socio") == PERSON) & (F.col("documento_socio") != UNKNOWN_DOCUMENT)
    )
    names = persons.select(
        F.col("documento_socio").alias("block"), F.col("nome_socio").alias("name")
    )
    return find_fuzzy_name_pairs(names, fold_name).withColumnRenamed(
        "block", "documento_socio"
    )


def find_similar_names(companies: DataFrame) -> DataFrame:
    """Find pairs of normalised company names with a trigram Jaccard similarity of at least 0.8.

    Each name is returned with its smallest ``cnpj``. Every pair is verified exactly, but candidates come from
    MinHash LSH: the false negative rate is about 0.1% at the threshold and far lower for more similar pairs.
    """
    normalised = companies.dropna(subset="cnpj").select(
        fold_name(F.col("razao_social")).alias("name"), "cnpj"
    )
    distinct_names = normalised.groupBy("name").agg(F.min("cnpj").alias("cnpj"))
    # Materialize to keep the generated ids stable.
    names = save(
        distinct_names.withColumn("item", F.monotonically_increasing_id())
    ).frame.where(F.length("name") >= 3)

    pairs = join_pair_attributes(save(find_candidate_pairs(names)), names, "item")
    sides = [
        F.struct(
            F.col(f"name_{side}").alias("name"), F.col(f"cnpj_{side}").alias("cnpj")
        )
        for side in "ab"
    ]
    first = F.least(*sides)
    second = F.greatest(*sides)
    scored_pairs = pairs.select(
        first["name"].alias("name_a"),
        second["name"].alias("name_b"),
        first["cnpj"].alias("cnpj_a"),
        second["cnpj"].alias("cnpj_b"),
        trigram_similarity(F.col("name_a"), F.col("name_b")).alias("similarity"),
    )
    return scored_pairs.where(F.col("similarity") >= MIN_SIMILARITY)
