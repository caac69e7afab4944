"""Dataset definitions, field layouts and code constants for the company registry files."""

from dataclasses import dataclass

from firmlake.functions.conversions import (
    compact_date,
    decimal_comma,
    exact_amount,
    lenient_int,
)
from firmlake.operators.relational import Field

# Partner types (tipo_socio).
CORPORATE, PERSON, FOREIGN = 1, 2, 3

# Company size codes (cod_porte): micro, small and all larger sizes.
MICRO, SMALL, LARGER = "01", "03", "05"
SIZE_CODES = (MICRO, SMALL, LARGER)

# The two oldest of the nine age bands for individuals.
OLDEST_AGE_BANDS = (8, 9)

# Change feed operation types.
INSERT, UPDATE, DELETE = "I", "U", "D"

# Masked placeholder for an individual whose document number is unknown.
UNKNOWN_DOCUMENT = "***000000**"

# Change feed metadata columns, which precede the fields of the changed row.
FEED_COLUMNS = {
    "change_id": "bigint",
    "change_kind": "string",
    "changed_at": "timestamp",
    "published_at": "timestamp",
}

# Individuals' document numbers are masked, so the name is also needed to identify a partner.
PARTNER_KEY = ("nome_socio", "documento_socio")
PARTNERSHIP_KEY = ("cnpj", *PARTNER_KEY)


@dataclass(frozen=True)
class Dataset:
    """A registry dataset's table name, file name suffix, change feed key and field layouts.

    ``silver_layout`` defines the published silver table. ``full_layout`` includes every field, with monetary
    amounts as exact decimals.
    """

    name: str
    suffix: str
    key: tuple[str, ...]
    silver_layout: tuple[Field, ...]
    full_layout: tuple[Field, ...]

    @property
    def width(self) -> int:
        """The number of fields per line."""
        return len(self.full_layout)

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the raw dataset, with positional string columns."""
        return ", ".join(f"{field.source} string" for field in self.full_layout)

    @property
    def feed_schema(self) -> str:
        """The DDL schema of the dataset's change feed."""
        return ", ".join(
            [
                *(f"{name} {dtype}" for name, dtype in FEED_COLUMNS.items()),
                self.raw_schema,
            ]
        )

    @property
    def text_layout(self) -> tuple[Field, ...]:
        """The full layout without type conversions, for comparing raw values."""
        return tuple(Field(field.position, field.name) for field in self.full_layout)


_COMPANY_FIELDS = (
    Field(0, "cnpj"),
    Field(1, "razao_social"),
    Field(2, "natureza_juridica", lenient_int),
    Field(3, "qualificacao_responsavel", lenient_int),
    Field(4, "capital_social", exact_amount),
    Field(5, "cod_porte"),
    Field(6, "governing_body"),
)
_PARTNER_FIELDS = (
    Field(0, "cnpj"),
    Field(1, "tipo_socio", lenient_int),
    Field(2, "nome_socio"),
    Field(3, "documento_socio"),
    Field(4, "codigo_qualificacao_socio"),
    Field(5, "entered_on", compact_date),
    Field(6, "pais", lenient_int),
    Field(7, "representative_document"),
    Field(8, "representative_name"),
    Field(9, "representative_role", lenient_int),
    Field(10, "age_band", lenient_int),
)
_SILVER_COMPANY_FIELDS = (
    *_COMPANY_FIELDS[:4],
    Field(4, "capital_social", decimal_comma),
    _COMPANY_FIELDS[5],
)

COMPANIES = Dataset(
    "empresas", "EMPRECSV", ("cnpj",), _SILVER_COMPANY_FIELDS, _COMPANY_FIELDS
)
PARTNERS = Dataset(
    "socios", "SOCIOCSV", PARTNERSHIP_KEY, _PARTNER_FIELDS[:5], _PARTNER_FIELDS
)
DATASETS = (COMPANIES, PARTNERS)
