"""Jobs that run the models on a directory of extracts. Use the rows flagged ``held_out`` to evaluate a model."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.functions.conversions import intended_amount
from firmlake.models.companies import predict_capital, predict_legal_form, predict_size
from firmlake.models.partners import predict_exits
from firmlake.models.segments import segment_companies
from firmlake.operators.relational import apply_layout
from firmlake.plans.gold import add_indicators
from firmlake.registry import COMPANIES
from firmlake.sources.extracts import Extracts


def impute_size_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a size code for every company, so that missing or invalid codes can be imputed."""
    extracts = Extracts(spark, data_dir)
    # Parse capital leniently: a malformed amount is unfit for reporting but just as useful for predicting size.
    converter_overrides = {"capital_social": intended_amount}
    layout = [
        field._replace(convert=converter_overrides.get(field.name, field.convert))
        for field in COMPANIES.full_layout
    ]
    return predict_size(
        add_indicators(
            apply_layout(extracts.table("raw_companies"), layout), extracts.partners()
        )
    )


def estimate_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the order of magnitude of every company's capital, including where it is missing or unparseable."""
    extracts = Extracts(spark, data_dir)
    return predict_capital(add_indicators(extracts.companies(), extracts.partners()))


def legal_form_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every company's legal form from its name, to impute unparseable codes and detect anomalous ones."""
    return predict_legal_form(Extracts(spark, data_dir).companies())


def partner_exit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each partner's probability of leaving a company between consecutive releases."""
    extracts = Extracts(spark, data_dir)
    return predict_exits(extracts.prior_partners(), extracts.partners())


def company_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into six segments by capital and partner count, as an alternative to the fixed target rule."""
    extracts = Extracts(spark, data_dir)
    return segment_companies(add_indicators(extracts.companies(), extracts.partners()))
