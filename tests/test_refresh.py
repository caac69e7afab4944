from collections import Counter

import pytest
from firmlake.plans.silver import store_silver
from firmlake.registry import PARTNERS
from firmlake.sources.tables import Table

# Synthetic landing files for the tests.
FILES = {
    "a.EMPRECSV": """\
"00000001";"AÇÚCAR; SÃO JOÃO";"2062";"49";"1000,50";"03";""
"00000002";"BETA";"2062";"05";"0,00";"03";""
"00000003";"GAMA";"2046";"10";"123456789,12";"05";""
"00000004";"IPÊ";"N/D";"49";"1.000,50";"03";""
"00000005";"JADE";"2062";"3.7";"";"03";""
"00000006";"LUA";"2062";"49";"10,00";"3";""
"00000007";"MAR";"2062";"49";"10,00";"";""
"00000008";"NORTE";"2062";"49";"10,00";"03";""
"00000008";"NORTE";"2062";"49";"10,00";"03";""
"00000009";"ONDA";"2062";"49";"10,00";"03";""
"";"SEM CHAVE";"2062";"49";"10,00";"03";""
""",
    "a.SOCIOCSV": """\
"00000001";"2";"P01";"001";"49";""
"00000001";"3";"P02";"002";"37";""
"00000002";"2";"P03";"003";"05";""
"2";"3";"P04";"004";"37";""
"00000003";"1";"P05";"005";"22";""
"00000003";"03";"P06";"006";"37";""
"00000005";"3";"";"007";"37";""
"00000006";"2";"P08";"008";"49";""
"00000006";"2";"P09";"009";"22";""
"00000007";"2";"P10";"010";"49";""
"00000007";"2";"P11";"011";"22";""
"00000008";"2";"P12";"012";"49";""
"00000008";"2";"P12";"012";"49";""
"00000009";"X";"P13";"013";"49";""
"00000009";"";"P14";"014";"22";""
"";"3";"P15";"015";"37";""
"99999999";"3";"P16";"016";"37";""
""",
}
GOLD = Counter(
    [
        ("00000001", 2, True, True),
        ("00000002", 1, False, False),
        ("00000003", 2, True, False),
        ("00000004", 0, False, False),
        ("00000005", 0, True, False),
        ("00000006", 2, False, False),
        ("00000007", 2, False, False),
        ("00000008", 2, False, True),
        ("00000008", 2, False, True),
        ("00000009", 2, False, True),
        (None, 0, False, False),
    ]
)


def test_silver_rejects_missing_columns(spark, warehouse):
    with pytest.raises(ValueError, match="_c4"):
        store_silver(
            warehouse,
            PARTNERS,
            spark.createDataFrame([("1", "2", "A", "B")], ["_c0", "_c1", "_c2", "_c3"]),
        )
