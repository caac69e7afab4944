"""Predict partner churn between releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.changes.releases import label_partnership_churn
from firmlake.functions.conversions import lenient_int
from firmlake.models.learning import FeatureSpec, Learner, log2_bucket
from firmlake.operators.relational import join_summary
from firmlake.plans.gold import summarize_partners
from firmlake.registry import PARTNERSHIP_KEY


def predict_exits(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Predict the probability that each named partnership in the prior release is absent from the current one.

    The current release supplies only the label, ``has_left``. The features are the partner's type, role, year
    of entry and age band, whether they have a document, and the company's partner count, all as of the
    prior release.
    """
    feature_exprs = {
        "type": F.col("tipo_socio"),
        "role": lenient_int(F.col("codigo_qualificacao_socio")),
        "entry_year": F.year("entered_on"),
        "age_band": F.col("age_band"),
        "has_document": F.col("documento_socio").isNotNull(),
        "partners": log2_bucket(F.col("qtde_socios")),
    }
    df = label_partnership_churn(
        join_summary(prior, summarize_partners(prior), "cnpj"), current, **feature_exprs
    )
    features = FeatureSpec({name: F.col(name) for name in feature_exprs})
    return Learner(df, PARTNERSHIP_KEY, "has_left", features).predict_probability(
        "exit_risk"
    )
