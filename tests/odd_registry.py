"""A small registry dataset of edge cases. All names, document numbers and malformed values are synthetic."""

import random

from tests.support import at, zip_bytes

HOT_KEY = "00000001"

_KEYS = [f"{number:08d}" for number in range(1, 61)] + [
    None,
    "",
    "1",
    " 00000002",
    "00000003 ",
    "ABC",
    "123456789",
]
_ORPHAN_KEYS = ["99999999", "7", " 61", "XYZ"]
_NAMES = [
    *(
        f"{first} {last}"
        for first in ("ANA", "JOÃO", "MARIA", "ZÉ")
        for last in ("LIMA", "LIMAS", "DA SILVA")
    ),
    *(
        None,
        "",
        " ",
        "N/D",
        "joão  lima",
        "JOÃO LIMA",
        ' A "B"; C ',
        "BARRA\\",
        "ЛИМА",
        "\U0001f600",
        "￮",
    ),
    "LONGO " * 900,
]
_DOCUMENTS = [
    "***111111**",
    "***222222**",
    "***333333**",
    " ***111111**",
    "***000000**",
    None,
    "",
]
_FORMS = ["2062"] * 8 + [
    *("2135", "2135", "02062", " 2054\t", "2062.7", "+2135", ".5"),
    *("3,0", "1e2", "2147483648", "", None),
]
_ROLES = ["49", "49", "05", "5", " 49", "22", "77", "X", None]
_AMOUNTS = ["1000,00"] * 6 + [
    *(
        "0,00",
        "10,00",
        "100000,00",
        "0,005",
        "-3,5",
        " 7,25 ",
        "12.5",
        "1,000",
        ",5",
        "5,",
    ),
    *("1.000,50", "N/D", "", None),
    *("9999999999999999,99", "9999999999999998,01", "10000000000000000,00"),
]
_SIZES = ["03"] * 6 + ["01", "05", "00", "3", " 03", "N/D", "", None]
_TYPES = ["2"] * 8 + ["1"] * 5 + ["3", "03", " 3", "3.7", "3,0", "X", None]
_DATES = [
    *(
        "20200131",
        "20200131",
        "20200229",
        "20201231",
        "20210101",
        "19000101",
        "20991231",
    ),
    *("18991231", "20230231", None),
]
_COUNTRIES = [None, None, "013", "13", "105", "999", "X"]
_CYCLE_EDGES = [(10, 11), (11, 12), (12, 10), (12, 13), (13, 12), (14, 14)]
# Cases that random generation rarely produces: a target owned by a larger company, and companies with elderly partners.
_RARE_COMPANIES = [
    (f"0000009{n}", "RARA", "2062", "49", None, size, None)
    for n, size in enumerate(["05", "03", "03"])
]
_RARE_PARTNERS = [
    *[("00000091", "1", "RARA", "00000090000100")] * 2,
    *(
        ("00000090", "2", name, *[None] * 7, age_band)
        for name, age_band in [("ZÉ LIMA", "9"), (None, "08")]
    ),
    *(("00000092", "2", "ZÉ LIMA", *[None] * 7, age_band) for age_band in ("9", "N/D")),
]
_MINUTE_OFFSETS = [0, 0, 29, 30, 60, 60.001, 61, 120, 121, 719, 1439.99, 1440, 3000]


def edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for each extract, keyed by table name."""
    draw = random.Random(seed)
    companies, partners = _make_rows_with_duplicates(
        draw, _make_company, 150
    ), _make_rows_with_duplicates(draw, _make_partner, 450)
    partners += [
        (f"{owned:08d}", "1", "HOLDING", f"{owner:08d}000100")
        for owner, owned in _CYCLE_EDGES
    ]
    companies += _RARE_COMPANIES
    partners += _RARE_PARTNERS
    files = {
        "A.EMPRECSV": companies[:90],
        "B.EMPRECSV": companies[90:],
        "A.SOCIOCSV": partners[:200],
    }
    files |= {
        "b c+%.SOCIOCSV": partners[200:],
        "A.sociocsv": partners[:5],
        "A.EMPRECSV.bak": companies[:5],
    }
    archives = [
        (
            f"{index}.zip",
            zip_bytes(
                {
                    name: "\r\n".join(_make_delimited_lines(draw, rows, '"')).encode(
                        "ISO-8859-1", "replace"
                    )
                }
            ),
        )
        for index, (name, rows) in enumerate(
            [*files.items(), ("A.SOCIOCSV", partners[100:300])]
        )
    ]
    return {
        "raw_companies": companies,
        "raw_partners": partners,
        "prior_companies": companies[40:]
        + _make_rows_with_duplicates(draw, _make_company, 15),
        "prior_partners": partners[100:]
        + _make_rows_with_duplicates(draw, _make_partner, 80),
        "company_changes": _make_change_feed(
            draw, _make_rows_with_duplicates(draw, _make_company, 120)
        ),
        "partner_changes": _make_change_feed(
            draw, partners[::5] + _make_rows_with_duplicates(draw, _make_partner, 120)
        ),
        "landed_archives": [
            *archives,
            ("copy.ZIP", archives[0][1]),
            ("0.zip.tmp", archives[0][1][:50]),
        ],
        "landed_lines": [
            (name, line_no, line)
            for name, rows in files.items()
            for line_no, line in enumerate(_make_delimited_lines(draw, rows, "\\"), 1)
        ],
        "registry_codes": [
            *(("natureza", "2062", "b"), ("natureza", "02062", "a")),
            *(("natureza", "2054", None), ("natureza", None, "c")),
            *(
                ("qualificacao", "49", "d"),
                ("qualificacao", "49", None),
                ("qualificacao", "X", "e"),
            ),
            *(("pais", "013", "f"), ("pais", "013", "f"), ("PAIS", "105", "g")),
        ],
    }


def _make_company(draw: random.Random) -> tuple:
    key = HOT_KEY if draw.random() < 0.2 else draw.choice(_KEYS)
    return (
        key,
        *map(
            draw.choice,
            (_NAMES, _FORMS, _ROLES, _AMOUNTS, _SIZES, [None, None, "VILA"]),
        ),
    )


def _make_partner(draw: random.Random) -> tuple:
    key = HOT_KEY if draw.random() < 0.33 else draw.choice(_KEYS + _ORPHAN_KEYS)
    partner_type = draw.choice(_TYPES)
    document = draw.choice(_DOCUMENTS)
    if partner_type == "1" and draw.random() < 0.8:
        document = f"{draw.randrange(70):08d}0001" + draw.choice(
            ["91", "36", "00", "9"]
        )
    field_choices = (
        _ROLES,
        _DATES,
        _COUNTRIES,
        _DOCUMENTS,
        [None, "REP A", "REP B"],
        _ROLES,
        ["0", "4", "9", "N/D", None],
    )
    return (
        key,
        partner_type,
        draw.choice(_NAMES),
        document,
        *map(draw.choice, field_choices),
    )


def _make_rows_with_duplicates(
    draw: random.Random, make_row, n_rows: int
) -> list[tuple]:
    rows = [make_row(draw) for _ in range(n_rows)]
    return rows + draw.sample(rows, n_rows // 10)


def _make_change_feed(draw: random.Random, rows: list[tuple]) -> list[tuple]:
    changes = []
    for change_id, row in enumerate(rows):
        minutes = draw.choice(_MINUTE_OFFSETS)
        publish_delay = draw.choice([1, 1, 48 * 60, 48 * 60 + 0.001, 20_000])
        changes.append(
            (
                change_id,
                draw.choice("IIUUUDd"),
                at(minutes),
                at(minutes + publish_delay),
                *row,
            )
        )
    return changes + draw.sample(changes, len(changes) // 5)


def _make_delimited_lines(
    draw: random.Random, rows: list[tuple], escape: str
) -> list[str]:
    """Serialize rows as delimited lines, mixing in blank lines, unclosed quotes and missing, extra or unquoted fields."""
    lines = [
        "",
        "   ",
        "\t",
        "00000004;2;UNQUOTED;;49",
        '"00000005";"3";"',
        '"00000006";"2";"CUT; OFF',
    ]
    for row in rows:
        values = [
            (value or "").replace("\\", "\\\\") if escape == "\\" else value or ""
            for value in row
        ]
        fields = ['"' + value.replace('"', f'{escape}"') + '"' for value in values]
        lines.append(
            ";".join(
                draw.choice(
                    [fields] * 10 + [fields[:3], [*fields, '"EXTRA"'], [*fields, ""]]
                )
            )
        )
    return lines
