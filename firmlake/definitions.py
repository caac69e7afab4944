"""Reference SQL definitions of each job's expected output, written for DuckDB.

Each definition is a ``.sql`` file next to its job. It is written for correctness rather than performance,
and the tests compare the job's output against it. Definitions may use the tables in ``typed_tables.sql`` and
the conversion macros below, and expect every extract to be registered as a view of the same name.
"""

import re
from importlib.resources import files

_SPACE = r"[ \t\n\x0B\f\r]*"

CONVERSIONS_SQL = {
    "READ_INT": (
        rf"(CASE WHEN regexp_full_match(@, '{_SPACE}[+-]?[0-9]+(\.[0-9]*)?{_SPACE}')"
        r" THEN TRY_CAST(regexp_extract(@, '[+-]?[0-9]+') AS INTEGER)"
        rf" WHEN regexp_full_match(@, '{_SPACE}[+-]?\.[0-9]+{_SPACE}') THEN 0 END)"
    ),
    "READ_FLOAT": (
        rf"(CASE WHEN regexp_full_match(@, '(?i){_SPACE}[+-]?([0-9.,]+(e[+-]?[0-9]+)?|inf|infinity){_SPACE}')"
        rf" OR regexp_full_match(@, '(?i){_SPACE}nan{_SPACE}') THEN TRY_CAST(replace(@, ',', '.') AS FLOAT) END)"
    ),
    "READ_AMOUNT": (
        rf"(CASE WHEN regexp_full_match(@, '{_SPACE}[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+){_SPACE}')"
        " THEN TRY_CAST(replace(@, ',', '.') AS DECIMAL(18, 2)) END)"
    ),
    "READ_DATE": (
        "(CASE WHEN regexp_full_match(@, '[0-9]{8}') AND @ >= '1900' THEN CAST(try_strptime(@, '%Y%m%d') AS DATE) END)"
    ),
    "REPAIR_KEY": "(CASE WHEN regexp_full_match(@, ' *[0-9]{1,8} *') THEN lpad(trim(@, ' '), 8, '0') END)",
    "FOLD_NAME": "trim(regexp_replace(upper(strip_accents(@)), '[^A-Z0-9]+', ' ', 'g'))",
}
_CONVERSION_CALL = re.compile(rf"\b({'|'.join(CONVERSIONS_SQL)})\(([\w.]+)\)")


def load_sql_definition(name: str) -> str:
    """Load a definition such as ``plans/gold_indicators`` as a standalone SQL statement."""
    return build_standalone_query(_read_sql(name))


def build_standalone_query(query: str) -> str:
    """Prepend the typed-table CTEs to a query and expand the conversion macros."""
    statement = f"{_read_sql('typed_tables')}SELECT * FROM (\n{query})"
    return _CONVERSION_CALL.sub(
        lambda match: CONVERSIONS_SQL[match[1]].replace("@", match[2]), statement
    )


def _read_sql(name: str) -> str:
    return files("firmlake").joinpath(f"{name}.sql").read_text("utf-8")
