"""Company reports enriched with code lookups and partner data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.aggregates import nulls_last
from firmlake.functions.conversions import lenient_int
from firmlake.operators.relational import join_summary, fill_defaults
from firmlake.operators.skew import balanced_join
from firmlake.registry import OLDEST_AGE_BANDS, PARTNER_KEY, PERSON
from firmlake.scratch import save

# Maps each code column to (code list name, output description column).
_CODE_LOOKUPS = {
    "natureza_juridica": ("natureza", "natureza_descricao"),
    "qualificacao_responsavel": ("qualificacao", "qualificacao_descricao"),
}


def add_code_descriptions(companies: DataFrame, codes: DataFrame) -> DataFrame:
    """Add legal form and responsible role descriptions to each company row, using null for unknown codes."""
    columns = ["cnpj", "razao_social"]
    for code_col, (code_list, description_col) in _CODE_LOOKUPS.items():
        lookup = (
            codes.where(F.col("code_list") == code_list)
            .select("code", "description")
            .toDF(code_col, description_col)
        )
        companies = balanced_join(companies, save(lookup), code_col, "left")
        columns += [code_col, description_col]
    return companies.select(*columns)


def add_responsible_partners(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Enrich each company row with the earliest-joining named partner in its declared responsible role.

    Ties are broken by smallest name, then document number. Null entry dates sort last.
    """
    role_col = "qualificacao_responsavel"
    named_partners = partners.dropna(subset="nome_socio").withColumn(
        role_col, lenient_int(F.col("codigo_qualificacao_socio"))
    )
    role_summary = named_partners.groupBy("cnpj", role_col).agg(
        F.count("*").alias("n_candidates"),
        F.min(F.struct(*nulls_last("entered_on", *PARTNER_KEY))).alias("chosen"),
    )
    joined = fill_defaults(
        join_summary(
            companies.select("cnpj", role_col), role_summary, ["cnpj", role_col]
        ),
        {"n_candidates": 0},
    )
    return joined.select(
        "cnpj",
        role_col,
        "n_candidates",
        "chosen.nome_socio",
        "chosen.documento_socio",
        "chosen.entered_on",
    )


def find_succession_candidates(
    key_indicators: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return registered companies whose partners are all individuals in the oldest age bands.

    A partner of unknown type or age could be a successor, so any such row excludes the company.
    """
    is_senior = F.coalesce(
        (F.col("tipo_socio") == PERSON) & F.col("age_band").isin(*OLDEST_AGE_BANDS),
        F.lit(False),
    )
    age_summary = partners.groupBy("cnpj").agg(
        F.bool_and(is_senior).alias("all_old"),
        F.min("age_band").alias("youngest_age_band"),
    )
    candidates = key_indicators.join(age_summary.where("all_old"), "cnpj")
    return candidates.select(
        "cnpj", "youngest_age_band", "qtde_socios", "doc_alvo", "capital_social"
    )
