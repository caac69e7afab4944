"""Entity resolution for partners across companies and releases.

Each mention gets a normalised name and a blocking key (``anchor``), the strongest identifier on its row:

- Companies are blocked on the key in their registration number. If the check digits are valid, the key alone
  determines the identity. Otherwise, the name must also match another in the block.
- People are blocked on the six visible digits of their document. These are not unique, so names must also match:
  within one edit per five characters (two at most), or one extending the other with extra words.
- Foreign partners have no document and are blocked on their country and their legal representative's document, with
  the same name matching. Foreign partners with the same country and an identical name are also merged.

A mention missing its blocking key or name is assigned to the single identity that matches its other fields,
checking its own company first. If there is no unambiguous match, it is left unmatched.

Most mentions need neither linking nor fallback matching, so each step joins and materializes only those it may change.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.changes.releases import union_releases
from firmlake.functions.identifiers import has_valid_check_digits, registration_key
from firmlake.functions.text import strip_accents
from firmlake.graphs.components import connected_components
from firmlake.matching.edits import find_fuzzy_name_pairs
from firmlake.operators.screening import split_by_bloom_filter
from firmlake.operators.skew import balanced_join, find_hot_keys, with_group_aggregates
from firmlake.registry import FOREIGN, PARTNERSHIP_KEY
from firmlake.scratch import MaterializedFrame, save

# Normalised form of the placeholder for a missing name.
_PLACEHOLDER = "N D"
_COMPANY = "company:"
_PERSON = "person:"
_FOREIGNER = "foreigner:"
# Names with fewer words are too common for prefix matching.
_FULL_NAME_WORDS = 3
_LETTERS_PER_EDIT = 5
_LENGTH_DIGITS = 10


def resolve_identities(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Resolve each distinct (``cnpj``, ``nome_socio``, ``documento_socio``) in either release to a partner.

    ``partner_id`` is a hash of the identity's smallest profile key, so ids are stable across reruns.
    ``canonical_name`` is the identity's most common spelling, ``matched_by`` is the rule that matched the
    mention, and ``in_prior`` and ``in_current`` flag which releases contain it.
    """
    mentions = _impute_countries(
        save(_with_blocking_keys(_extract_mentions(prior, current)))
    )
    profile = F.when(F.col("is_conclusive"), F.col("anchor")).otherwise(
        _build_profile_key("anchor", "name")
    )
    mentions = mentions.withColumn("profile", profile)
    complete = _resolve_complete_mentions(mentions.dropna(subset="profile"))
    combined = complete.unionByName(
        _resolve_incomplete_mentions(
            save(mentions.where(F.isnull("profile")).drop("profile")), complete
        )
    )

    with_spelling = with_group_aggregates(
        combined.withColumn("is_named", F.isnotnull("name")),
        ["identity"],
        best=_most_common_spelling(),
    )
    canonical_name = F.substr("best", F.lit(_LENGTH_DIGITS + 1))
    resolved = with_spelling.withColumns(
        {"partner_id": F.md5("identity"), "canonical_name": canonical_name}
    )
    return resolved.select(
        *PARTNERSHIP_KEY,
        "partner_id",
        "canonical_name",
        "matched_by",
        "in_prior",
        "in_current"
    )


def normalise_name(name: Column) -> Column:
    """Upper-case a name in any script and strip accents, punctuation and quoted nicknames. Placeholders become null."""
    without_nickname = F.regexp_replace(strip_accents(name), r'(?<=\S)\s+"[^"]*"', "")
    normalised = F.trim(
        F.regexp_replace(F.upper(without_nickname), r"[^\p{L}\p{N}]+", " ")
    )
    return F.nullif(F.nullif(normalised, F.lit("")), F.lit(_PLACEHOLDER))


def _extract_mentions(prior: DataFrame, current: DataFrame) -> DataFrame:
    partners = union_releases(prior, current, prior.columns)
    # The partner type is often unparseable, but a country without a document also indicates a foreign partner.
    is_foreign = (F.col("tipo_socio") == FOREIGN) | (
        F.col("pais").isNotNull() & F.isnull("documento_socio")
    )
    mentions = partners.groupBy(*PARTNERSHIP_KEY).agg(
        F.bool_or(~F.col("is_current")).alias("in_prior"),
        F.bool_or("is_current").alias("in_current"),
        F.min(F.when(is_foreign, F.col("pais"))).alias("country"),
        F.min(
            F.when(is_foreign, _visible_digits(F.col("representative_document")))
        ).alias("representative"),
    )
    return mentions.withColumn("name", normalise_name(F.col("nome_socio")))


def _impute_countries(mentions: MaterializedFrame) -> DataFrame:
    """Impute a foreign partner's missing country from mentions with the same name and representative, if they agree."""
    foreign_groups = mentions.frame.dropna(
        subset=["representative", "country"]
    ).groupBy("representative", "name")
    country_lookup = foreign_groups.agg(
        F.when(F.min("country") == F.max("country"), F.min("country")).alias("country")
    )
    needs_country = F.isnull("country") & F.isnotnull("representative")
    missing_country = mentions.frame.where(needs_country).drop("country")
    imputed = save(
        _with_blocking_keys(
            balanced_join(
                missing_country,
                save(country_lookup),
                ["representative", "name"],
                "left",
            )
        )
    )
    return (
        mentions.frame.where(~needs_country)
        .unionByName(imputed.frame)
        .drop("representative")
    )


def _with_blocking_keys(mentions: DataFrame) -> DataFrame:
    """Add the blocking key (``anchor``) and whether it identifies the partner without a name (``is_conclusive``)."""
    document = F.trim("documento_socio")
    company_key = registration_key(document)
    blocking_key = F.coalesce(
        F.concat(F.lit(_COMPANY), company_key),
        F.concat(F.lit(_PERSON), _visible_digits(document)),
        F.concat(
            F.lit(_FOREIGNER), "representative", F.lit("/"), F.concat_ws("", "country")
        ),
    )
    is_conclusive = F.when(
        company_key.isNotNull(), has_valid_check_digits(document)
    ).otherwise(False)
    return mentions.withColumns(
        {"anchor": blocking_key, "is_conclusive": is_conclusive}
    )


def _visible_digits(masked_document: Column) -> Column:
    digits = F.regexp_extract(masked_document, r"\A\s*\*+([0-9]{6})\*+\s*\z", 1)
    return F.nullif(F.concat(F.lit("0"), digits).cast("int"), F.lit(0))


def _resolve_complete_mentions(mentions: DataFrame) -> DataFrame:
    """Replace ``profile`` with the resolved ``identity`` for mentions that have enough identifying fields."""
    blocking_key = F.col("anchor")
    is_conclusive = F.col("is_conclusive")
    named_mentions = mentions.dropna(subset=["anchor", "name"])
    profiles = save(
        named_mentions.select("anchor", "name", "country", "is_conclusive").distinct()
    )

    registration_edges = profiles.frame.where(is_conclusive).select(
        blocking_key.alias("a"), _build_profile_key("anchor", "name").alias("b")
    )
    edges = registration_edges.union(_link_misspelt_names(profiles)).union(
        _link_name_prefixes(profiles)
    )
    components = save(
        connected_components(edges.union(_link_foreign_profiles(profiles)))
    )
    identity_lookup = with_group_aggregates(
        components, ["component"], merged=F.min("node")
    )
    identity_lookup = save(
        identity_lookup.select(F.col("node").alias("profile"), "merged").where(
            F.col("profile") != F.col("merged")
        )
    )

    candidates, non_candidates = split_by_bloom_filter(
        mentions, identity_lookup, ["profile"]
    )
    joined = save(balanced_join(candidates, identity_lookup, "profile", "left"))
    combined = non_candidates.unionByName(joined.frame, allowMissingColumns=True)
    matched_by = (
        F.when(is_conclusive, "registration_number")
        .when(blocking_key.startswith(_FOREIGNER), "representative_and_name")
        .otherwise("document_and_name")
    )
    identity_columns = {
        "identity": F.coalesce("merged", "profile"),
        "matched_by": matched_by,
    }
    return combined.withColumns(identity_columns).drop("profile", "merged")


def _link_misspelt_names(profiles: MaterializedFrame) -> DataFrame:
    """Build edges between profiles in the same block whose names are within a length-scaled edit distance."""
    candidates = find_fuzzy_name_pairs(
        profiles.frame.select(F.col("anchor").alias("block"), "name")
    )
    matches = candidates.where(
        F.col("distance") * _LETTERS_PER_EDIT
        <= F.greatest(F.length("name_a"), F.length("name_b"))
    )
    return matches.select(
        _build_profile_key("block", "name_a").alias("a"),
        _build_profile_key("block", "name_b").alias("b"),
    )


def _link_name_prefixes(profiles: MaterializedFrame) -> DataFrame:
    """Build edges between profiles in the same block where one name is a whole-word prefix of the other."""
    n_words = F.size(F.split("name", " "))
    long_names = profiles.frame.where(n_words > _FULL_NAME_WORDS)
    prefix_lengths = long_names.withColumn(
        "n_kept", F.explode(F.sequence(F.lit(_FULL_NAME_WORDS), n_words - 1))
    )
    prefixes = prefix_lengths.withColumn(
        "opening", F.expr("substring_index(name, ' ', n_kept)")
    )
    suffix = F.substr("name", F.length("opening") + 1, F.length("name"))
    candidates = prefixes.select(
        _build_profile_key("anchor", "opening").alias("a"), suffix.alias("rest")
    )
    matches = balanced_join(
        candidates,
        profiles.frame.select(_build_profile_key("anchor", "name").alias("a")),
        "a",
        "semi",
    )
    return matches.select("a", F.concat("a", "rest").alias("b"))


def _link_foreign_profiles(profiles: MaterializedFrame) -> DataFrame:
    """Build edges between foreign profiles with the same name and country, across representatives."""
    foreign_profiles = profiles.frame.where(
        F.col("anchor").startswith(_FOREIGNER)
    ).dropna(subset="country")
    with_min_key = with_group_aggregates(
        foreign_profiles, ["name", "country"], first_anchor=F.min("anchor")
    )
    return with_min_key.select(
        _build_profile_key("first_anchor", "name").alias("a"),
        _build_profile_key("anchor", "name").alias("b"),
    )


def _resolve_incomplete_mentions(
    incomplete: MaterializedFrame, complete: DataFrame
) -> DataFrame:
    """Assign an identity to mentions that are missing a blocking key or a name."""
    match_rules = {
        "name_in_company": ["cnpj", "name"],
        "document_in_company": ["cnpj", "anchor"],
        "unique_name": ["name"],
    }
    joined = incomplete.frame
    for rule, join_keys in match_rules.items():
        candidates, _ = split_by_bloom_filter(complete, incomplete, join_keys)
        identity_bounds = candidates.groupBy(*join_keys).agg(
            F.min("identity").alias(rule), F.max("identity").alias("last")
        )
        unambiguous = identity_bounds.where(F.col(rule) == F.col("last")).drop("last")
        joined = balanced_join(
            joined,
            unambiguous,
            join_keys,
            "left",
            hot=find_hot_keys(incomplete, join_keys),
        )

    # Group unmatched mentions by name and country, or else by name and company. Unnamed ones each get their own identity.
    has_name = F.col("name").isNotNull()
    has_country = F.col("country").isNotNull()
    fallback_identity = (
        F.when(has_name & has_country, F.to_json(F.struct("name", "country")))
        .when(has_name, F.to_json(F.struct("name", "cnpj")))
        .otherwise(F.to_json(F.struct(*PARTNERSHIP_KEY)))
    )
    matched_by = F.coalesce(
        *(F.when(F.col(rule).isNotNull(), rule) for rule in match_rules),
        F.lit("unmatched")
    )
    resolved = joined.withColumns(
        {
            "identity": F.coalesce(*match_rules, fallback_identity),
            "matched_by": matched_by,
        }
    )
    return save(resolved.drop(*match_rules)).frame


def _most_common_spelling() -> Column:
    """Return a group's most common spelling, length-prefixed so ties break by shortest, then lexicographically."""
    spelling = F.concat(
        F.lpad(F.length("nome_socio").cast("string"), _LENGTH_DIGITS, "0"), "nome_socio"
    )
    return F.mode(F.when(F.col("is_named"), spelling), deterministic=True)


def _build_profile_key(blocking_key_col: str, name_col: str) -> Column:
    return F.concat(blocking_key_col, F.lit(":"), name_col)
