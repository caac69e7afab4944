"""Search the registry by name, returning the exact top match by cosine similarity of IDF-weighted words.

Names are deduplicated by word set before indexing and searching. Candidate pairs come from the prefix filter of
Bayardo, Ma and Srikant (WWW 2007). With words ordered from rare to common, the overlap of two names is bounded by the
smaller suffix weight from their first shared word onward. Only a short prefix of each name therefore needs indexing,
and frequent words such as 'LTDA' rarely generate candidates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.identifiers import registration_key
from firmlake.functions.text import fold_name
from firmlake.operators.skew import (
    balanced_join,
    join_pair_attributes,
    with_group_aggregates,
)
from firmlake.registry import CORPORATE
from firmlake.scratch import MaterializedFrame, save

SCORE_DECIMALS = 9

# Target entries per salt bucket (``strip``) of a word's posting list. Salting spreads frequent words across tasks.
_STRIP_ENTRIES = 1_024


def find_unmatched_owner_names(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Return the distinct names (``nome_socio``) of corporate partners whose document matches no registered company."""
    corporate_partners = partners.where(F.col("tipo_socio") == CORPORATE).dropna(
        subset="nome_socio"
    )
    owner_keys = corporate_partners.select(
        "nome_socio", registration_key(F.col("documento_socio")).alias("cnpj")
    )
    return (
        balanced_join(owner_keys, companies.select("cnpj").distinct(), "cnpj", "anti")
        .select("nome_socio")
        .distinct()
    )


def search_companies(
    names: DataFrame, companies: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Return the ``cnpj``, ``razao_social`` and ``score`` of the best-matching entry for each ``nome_socio``.

    Entries are the N distinct (key, name) pairs. A word found in d entries has IDF weight 1 + ln((1 + N) / (1 + d)).
    Scores are compared at ``SCORE_DECIMALS`` decimal places, with ties broken by smallest key, then name. All three
    columns are null when no entry reaches the threshold, for example when the name has no words.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be a cosine above 0 and up to 1")
    queries = save(names.select("nome_socio", _word_set("nome_socio")))
    entries = companies.select("cnpj", "razao_social").dropna().distinct()
    entries = entries.select(
        _word_set("razao_social"), F.struct("cnpj", "razao_social").alias("entry")
    )
    word_sets = entries.unionByName(
        queries.frame.select("words"), allowMissingColumns=True
    ).groupBy("words")
    word_sets = save(
        word_sets.agg(
            F.count("entry").alias("n_entries"), F.min("entry").alias("entry")
        ),
        n=F.sum("n_entries"),
    )

    nonempty_sets = word_sets.frame.where(F.col("words") != "").withColumn(
        "id", _word_set_id()
    )
    word_weights = save(
        _compute_word_weights(nonempty_sets, word_sets.metrics["n"] or 0)
    )
    terms = word_weights.frame.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("mass", "word"))).alias("terms")
    )
    vectors = terms.join(nonempty_sets.select("id", "entry"), "id")
    fuzzy_matches = _select_best_matches(
        join_pair_attributes(
            save(_generate_candidates(word_weights, threshold)), vectors, "id"
        ),
        threshold,
    )
    # An identical word set already has the maximum score, so these names skip the similarity search.
    exact_matches = nonempty_sets.where(F.col("n_entries") > 0).select(
        "id", "entry", F.lit(1.0).alias("score")
    )
    results = balanced_join(
        queries.select("nome_socio", _word_set_id()),
        fuzzy_matches.unionByName(exact_matches),
        "id",
        "left",
    )
    return results.select("nome_socio", "entry.cnpj", "entry.razao_social", "score")


def _word_set(name: str) -> Column:
    return F.array_join(
        F.sort_array(F.array_distinct(F.split(fold_name(F.col(name)), " "))), " "
    ).alias("words")


def _word_set_id() -> Column:
    return F.unhex(F.md5("words")).alias("id")


def _compute_word_weights(word_sets: DataFrame, n_entries: int) -> DataFrame:
    """Return each word's squared weight (``mass``), with its suffix sum (``rest``) and the ``total`` of its set."""
    words = word_sets.select(
        "id", "n_entries", F.explode(F.split("words", " ")).alias("word")
    )
    with_frequency = with_group_aggregates(
        words, ["word"], frequency=F.sum("n_entries")
    )
    weighted = with_frequency.withColumn(
        "mass", (1 + F.ln((1 + n_entries) / (1 + F.col("frequency")))) ** 2
    )
    set_window = Window.partitionBy("id")
    suffix_sum = F.sum("mass").over(set_window.orderBy(F.desc("frequency"), "word"))
    return weighted.withColumns(
        {"rest": suffix_sum, "total": F.sum("mass").over(set_window)}
    )


def _generate_candidates(
    word_weights: MaterializedFrame, threshold: float
) -> DataFrame:
    """Return distinct pairs of query set ``a`` and registry set ``b``, including all that reach the threshold."""
    bound = threshold - 10**-SCORE_DECIMALS
    prefixes = word_weights.frame.where(
        (F.col("frequency") > 0) & (F.col("rest") >= bound**2 * F.col("total"))
    )
    n_buckets = F.ceil(F.col("frequency") / _STRIP_ENTRIES)

    def build_join_side(side: str, condition: Column, salt: Column) -> DataFrame:
        salted = prefixes.where(condition).select("word", salt, "id", "rest", "total")
        return salted.toDF("word", "strip", side, f"rest_{side}", f"total_{side}")

    probes = build_join_side(
        "a", F.col("n_entries") == 0, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    postings = build_join_side(
        "b", F.col("n_entries") > 0, F.pmod(F.xxhash64("id"), n_buckets)
    )
    is_candidate = F.least("rest_a", "rest_b") >= bound * F.sqrt(
        F.col("total_a") * F.col("total_b")
    )
    return (
        balanced_join(probes, postings, ["word", "strip"])
        .where(is_candidate)
        .select("a", "b")
        .distinct()
    )


def _select_best_matches(pairs: DataFrame, threshold: float) -> DataFrame:
    def squared_norm(terms: Column | str) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term["mass"])

    cosine = squared_norm(F.array_intersect("terms_a", "terms_b")) / F.sqrt(
        squared_norm("terms_a") * squared_norm("terms_b")
    )
    scored = pairs.select(
        F.col("a").alias("id"), F.col("entry_b").alias("entry"), cosine.alias("score")
    )
    rounded_score = F.round("score", SCORE_DECIMALS)
    best_matches = scored.groupBy("id").agg(
        F.min(F.struct(-rounded_score, "entry", "score")).alias("best")
    )
    return best_matches.select("id", "best.entry", "best.score").where(
        rounded_score >= threshold
    )
