"""Downstream exports: target companies as delimited text, and companies with nested partners as JSON documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.aggregates import nulls_last
from firmlake.operators.ordering import OrderedGroups
from firmlake.operators.skew import find_hot_keys, is_hot_key
from firmlake.plans.gold import DEFAULT_RULES, BusinessRules, add_indicators
from firmlake.registry import PARTNER_KEY
from firmlake.sources.tables import Table

PAGE_SIZE = 500

_TARGET_COLUMNS = (
    "cnpj",
    "razao_social",
    "capital_social",
    "qtde_socios",
    "flag_socio_estrangeiro",
)

# Preserve spaces and line breaks in names. Multiline CSV is not splittable on read, so cap the records per file.
_DELIMITED_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}


def export_targets(
    companies: DataFrame,
    partners: DataFrame,
    output_table: Table,
    rules: BusinessRules = DEFAULT_RULES,
) -> Table:
    """Overwrite ``output_table`` with the target company rows as ';'-delimited UTF-8 files, each with a header."""
    indicators = add_indicators(
        companies.where(rules.has_target_size()), partners, rules
    )
    targets = (
        indicators.where("doc_alvo")
        .select(*_TARGET_COLUMNS)
        .replace("", None, ["cnpj", "razao_social"])
    )
    return output_table.replace(targets, "csv", _DELIMITED_OPTIONS)


def paginate_partners(
    companies: DataFrame, partners: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Collect each company's distinct named partners, ordered by name and document, into pages numbered from 1.

    A company without partners gets one empty page. For non-skewed keys, the window, aggregation and join share
    one shuffle. Only hot keys use the sliced sort in ``OrderedGroups``, and no array exceeds ``page_size``.
    """
    company_keys = companies.select("cnpj").dropna().distinct()
    partner = F.struct(*nulls_last(*PARTNER_KEY)).alias("partner")
    named_partners = partners.dropna(subset=["cnpj", "nome_socio"]).select(
        "cnpj", partner
    )
    hot_keys = find_hot_keys(named_partners, ["cnpj"])
    is_hot = is_hot_key(["cnpj"], hot_keys)

    position = F.dense_rank().over(Window.partitionBy("cnpj").orderBy("partner")) - 1
    non_empty_pages = _collect_pages(
        named_partners.where(~is_hot).withColumn("position", position), page_size
    )
    pages = company_keys.where(~is_hot).join(non_empty_pages, "cnpj", "left")
    pages = pages.withColumns(
        {
            "page": F.coalesce("page", F.lit(1)),
            "partners": F.coalesce("partners", F.array()),
        }
    )
    if not hot_keys:
        return pages

    # Safe to broadcast: there are at most MAX_HOT_KEYS hot keys.
    hot_key_rows = (
        named_partners.where(is_hot)
        .join(F.broadcast(company_keys.where(is_hot)), "cnpj", "semi")
        .distinct()
    )
    hot_key_rows = (
        OrderedGroups.of(hot_key_rows, ["cnpj"], ["partner"])
        .with_total_before("position", F.lit(1))
        .rows()
    )
    return pages.unionByName(_collect_pages(hot_key_rows, page_size))


def _collect_pages(ranked_partners: DataFrame, page_size: int) -> DataFrame:
    """Group partners into pages by their zero-based ``position``."""
    page = (F.floor(F.col("position") / page_size) + 1).cast("int").alias("page")
    sorted_partners = F.sort_array(F.collect_set("partner"))
    partner_structs = F.transform(
        sorted_partners,
        lambda partner: F.struct(*(partner[name].alias(name) for name in PARTNER_KEY)),
    )
    return ranked_partners.groupBy("cnpj", page).agg(partner_structs.alias("partners"))
