"""A small export made up mostly of edge cases. All data, including the malformed text, is synthetic."""

import random
from datetime import datetime

from tests.samples import (
    day,
    deaths_row,
    economy_row,
    gold_row,
    health_row,
    overdose_row,
    variable,
)
from vitalake.schemas import DOCTOR_DENSITY, LIFE_EXPECTANCY

_COUNTRY_CODES = [
    "AA",
    "aa",
    "AA ",
    "",
    "Ö",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
    None,
]
_COUNTRY_NAMES = [
    "Aland",
    'The "B", land ',
    "two\nlines",
    "back\\",
    "\N{GRINNING FACE}",
    "",
    None,
]
_NUMBERS = [
    "1",
    "1.0",
    "-0",
    " 2.5 ",
    "-3e2",
    ".5",
    "0",
    "NaN",
    "1,5",
    "1f",
    "..",
    "",
    None,
]
_YEARS = [
    "2000",
    "2001",
    " 2001",
    "2018",
    "2019",
    "2000-2002",
    "2002-2000",
    "2001-",
    "2001.0",
    "FY01",
    "",
    None,
]
_INDICATOR_CODES = [
    LIFE_EXPECTANCY,
    DOCTOR_DENSITY,
    "NY.GDP.PCAP.CD",
    "ny.gdp.pcap.cd",
    "year",
    "a`b ${env:HOME}'",
    "",
]

_CSV_FILES = [
    "",
    "\n \r\n",
    "Only,A Header",
    'Year,"A, (B)",Value,,Value\r\n#date,,"#tag",,\r\n\r\n2000,"x ""y"", z",1.5,,2\r\n2001,""\r\n 2002 ,,NaN,,,surplus',
    "\n\nValue,Big,Huge,year,Blank\n1e3,2147483648,9223372036854775808,-5, \n,,,,\n",
]
_JSON_FILES = [
    "",
    "<html>Bad gateway</html>",
    '{"a": 1, "b": 1, "c": [], "d": {}, "e": true, "f": null, "g": 1, "h": 9223372036854775807, "i": 1}\r\n\r\n[1]',
    '{"a": 2, "A": "x", "b": 1.0, "c": [1], "d": {"x": 1}, "g": "1", "i": 9223372036854775808, "j": 1e2}\n{"cut": ',
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    choice = random.Random(9).choice

    def make_landing_rows(contents: list[str]) -> list[tuple]:
        timestamps = [
            datetime(2024, 4, 1, microsecond=900_000),
            datetime(2024, 4, 8),
            datetime(2024, 4, 9),
        ]
        return [
            (f"{choice('aA')}{index}", choice(timestamps), text)
            for index, text in enumerate(contents * 3)
        ]

    def make_value() -> float:
        return choice([0.0, -2.0, 0.5, 1.0, 1.0, 1.25, 2.0, 3.0, 4096.0])

    def make_data_point() -> tuple:
        return (
            choice([1, 2, 3, 2**40, None]),
            choice([2000, "2001", 1999, "x"]),
            choice([make_value(), None]),
        )

    def make_variable() -> dict:
        points = [make_data_point() for _ in range(3)]
        invalid_fields = choice(
            [{}, {}, {"values": [1.0]}, {"years": None}, {"datasetName": None}]
        )
        updated_at = choice([None, "2020-01-01T03:00:00+02:00", "2020-01-01T02:00:00Z"])
        return (
            variable(choice(["Opioid", "Drug", "opioid"]), updated_at, *points)
            | invalid_fields
        )

    def make_health_row() -> tuple:
        return health_row(
            gho_code=choice([*_INDICATOR_CODES[:2] * 3, "#tag", "WHOSIS_000015", None]),
            gho_display=choice(_COUNTRY_NAMES),
            publishstate_code=choice(["PUBLISHED"] * 5 + ["VOID", None]),
            country_code=choice(_COUNTRY_CODES),
            year_code=choice(_YEARS),
            sex_code=choice([None, None, "BTSX", "F", "M"]),
            numeric=choice(_NUMBERS),
            display_value=choice(_NUMBERS),
            ingestion_date=day(choice([1, 2, 20])),
        )

    def make_economy_row() -> tuple:
        return economy_row(
            country_name=choice(_COUNTRY_NAMES),
            country_iso3=choice(_COUNTRY_CODES[:2] + ["#tag", None]),
            year=choice(_YEARS),
            indicator_name=choice(_COUNTRY_NAMES),
            indicator_code=choice([*_INDICATOR_CODES[2:], "A.FE", "#tag", None]),
            value=choice(_NUMBERS),
            ingestion_date=day(choice([1, 2, 20, 21])),
        )

    def make_overdose_row() -> tuple:
        entities = {
            choice([1, 2, 2**40, "x"]): (choice(_COUNTRY_NAMES), choice(_COUNTRY_CODES))
            for _ in range(2)
        }
        return overdose_row(
            entities, make_variable(), make_variable(), ingested=choice([1, 20])
        )

    years = range(2000, 2019)
    return {
        "who_files": make_landing_rows(_CSV_FILES),
        "wb_files": make_landing_rows(_CSV_FILES[:3]),
        "overdose_files": make_landing_rows(_JSON_FILES),
        "who_bronze": [make_health_row() for _ in range(1500)],
        "wb_bronze": [make_economy_row() for _ in range(1500)],
        "overdose_bronze": [make_overdose_row() for _ in range(40)]
        + [(text, text, day(2)) for text in ("{}", "{", None)],
        "stored_indicators": [
            (
                choice(_INDICATOR_CODES),
                choice(_COUNTRY_CODES),
                choice(years),
                make_value(),
            )
            for _ in range(1800)
        ],
        "stored_descriptions": [
            (choice(_INDICATOR_CODES), choice(_COUNTRY_NAMES)) for _ in range(9)
        ],
        "stored_overdoses": [
            deaths_row(
                choice(_COUNTRY_NAMES),
                choice(_COUNTRY_CODES[:-1]),
                choice(years),
                opioids=make_value(),
                cocaine=1.0,
            )
            for _ in range(200)
        ],
        "stored_gold": [
            gold_row(
                choice(_COUNTRY_NAMES), choice(years), medical_doctors=make_value()
            )
            for _ in range(200)
        ],
    }
