"""Predict a company's size, capital and legal form from its other attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.conversions import lenient_int
from firmlake.functions.text import fold_name
from firmlake.models.learning import FeatureSpec, Learner, log2_bucket
from firmlake.registry import SIZE_CODES

# Capital on a log10 scale. Values outside the plausible range are placeholders or typos and carry no signal.
_LOG_CAPITAL_BOUNDS = (1, 10)
_TYPICAL_LOG_CAPITAL = 4.5


def predict_size(indicators: DataFrame) -> DataFrame:
    """Predict each company row's size code from its legal form, capital and foreign-partner flag.

    Role and partner count are excluded: they follow from the legal form, and only added noise in cross-validation.
    """
    is_plausible = _log_capital().between(*_LOG_CAPITAL_BOUNDS)
    magnitude = F.when(
        is_plausible, F.round(_log_capital() - _TYPICAL_LOG_CAPITAL, 2)
    ).otherwise(0)
    features = FeatureSpec(
        categories={
            "form": F.col("natureza_juridica"),
            "foreign": F.col("flag_socio_estrangeiro"),
            "is_plausible": is_plausible,
            # Legal form is much more predictive when capital is missing or implausible.
            "form_without_capital": F.when(
                ~F.coalesce(is_plausible, F.lit(False)), F.col("natureza_juridica")
            ),
        },
        # The quadratic term lets the variance of capital differ between size classes.
        numbers={"magnitude": magnitude, "squared_magnitude": magnitude * magnitude},
    )
    df = indicators.withColumn(
        "known_size", F.when(F.col("cod_porte").isin(*SIZE_CODES), F.col("cod_porte"))
    )
    return Learner(df, ["cnpj"], "known_size", features).predict_class(
        "predicted_size", SIZE_CODES
    )


def predict_capital(indicators: DataFrame) -> DataFrame:
    """Predict each company row's log10 capital from its legal form, role, size and partners."""
    size = lenient_int(F.col("cod_porte"))
    features = FeatureSpec(
        categories={
            "form": F.col("natureza_juridica"),
            "role": F.col("qualificacao_responsavel"),
            "size": size,
            "form_and_size": F.array("natureza_juridica", size),
            "partners": log2_bucket(F.col("qtde_socios")),
            "foreign": F.col("flag_socio_estrangeiro"),
        }
    )
    df = indicators.withColumn("log_capital", _log_capital())
    return Learner(df, ["cnpj"], "log_capital", features).predict_number(
        "predicted_log_capital"
    )


def predict_legal_form(companies: DataFrame) -> DataFrame:
    """Predict each named company row's legal form from its name alone.

    Every word is a feature, and the trailing words get extra features because 'LTDA' or 'S A' appears there.
    Word suffixes distinguish sole traders' personal names from trade names, even for out-of-vocabulary words.
    """
    named_companies = companies.dropna(subset="razao_social").withColumnRenamed(
        "natureza_juridica", "known_form"
    )
    df = named_companies.withColumn("folded", fold_name(F.col("razao_social")))
    words = F.split("folded", " ")
    suffixes = F.transform(
        words, lambda word: F.concat(F.lit("-"), F.right(word, F.lit(3)))
    )
    features = FeatureSpec(
        categories={
            "last_word": F.substring_index("folded", " ", -1),
            "last_two_words": F.substring_index("folded", " ", -2),
            "n_words": F.size(words),
        },
        word_lists={"words": words, "endings": suffixes},
    )
    return Learner(df, ["cnpj", "razao_social"], "known_form", features).predict_label(
        "predicted_form"
    )


def _log_capital() -> Column:
    return F.when(F.col("capital_social") > 0, F.log10("capital_social"))
