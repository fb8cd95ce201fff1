"""Tests for the feed transforms using hand-written rows. All dirty values and malformed documents are synthetic."""

from datetime import datetime

from tests.samples import (
    ECONOMY_BRONZE,
    HEALTH_BRONZE,
    OVERDOSE_BRONZE,
    day,
    deaths_row,
    economy_row,
    gold_row,
    health_row,
    overdose_row,
    variable,
)
from tests.support import assert_rows
from vitalake.feeds import economy, gold, health, overdoses
from vitalake.schemas import (
    DOCTOR_DENSITY,
    GOLD_ALL_SCHEMA,
    GOLD_HEALTH_SCHEMA,
    INDICATORS_SCHEMA,
    LIFE_EXPECTANCY,
    OVERDOSES_SCHEMA,
)

EARLY = "2020-01-01T00:00:00Z"
LATE = "2021-01-01T00:00:00Z"


def test_health_filtering_matches_row_outcomes(frame):
    cases = [
        ({}, "kept"),
        ({"sex_code": "BTSX", "country_code": None, "numeric": " 2e0 "}, "kept"),
        ({"numeric": "4,5", "display_value": "4.5"}, "kept_as_zero"),
        ({"gho_code": None}, "no_code"),
        ({"gho_code": "#indicator+code", "publishstate_code": "#status"}, "tag_row"),
        ({"gho_code": "WHOSIS_000015"}, "excluded_code"),
        *(
            ({"publishstate_code": state}, "not_published")
            for state in (None, "VOID", "published")
        ),
        *(({"sex_code": sex}, "one_sex") for sex in ("F", " BTSX", "")),
        *(
            ({"year_code": year}, "bad_year")
            for year in (None, "2003.0", "2003–2005", "-")
        ),
        *(
            ({"year_code": year}, "year_out_of_range")
            for year in ("1999-2019", "99999999999")
        ),
    ]
    bronze_df = frame(
        [health_row(**overrides) for overrides, _ in cases], HEALTH_BRONZE
    )
    assert [outcome for (outcome,) in bronze_df.select(health.outcome()).collect()] == [
        outcome for _, outcome in cases
    ]
    assert_rows(
        health.normalise(bronze_df),
        [
            ("H1", "Beds", "AA", 2010, 1.5),
            ("H1", "Beds", None, 2010, 2.0),
            ("H1", "Beds", "AA", 2010, 0.0),
        ],
    )


def test_period_explodes_to_endpoints_or_all_years(frame):
    expected_by_period = {
        "2003-2005": ([2003, 2005], [2003, 2004, 2005]),
        " 2005 - 2004": ([2004, 2005], [2004, 2005]),
        "2010-2010": ([2010, 2010], [2010]),
        "1990-2001": ([2001], [2000, 2001]),
        "2017-99999999999999999999": ([2017], [2017, 2018]),
        "2015-": ([2015], []),
        "2001-2002-2003": ([2001, 2002, 2003], []),
        "1980-1990": ([], []),
    }
    bronze_df = frame(
        [
            health_row(year_code=period, country_code=period)
            for period in expected_by_period
        ],
        HEALTH_BRONZE,
    )
    for index, transform in enumerate([health.normalise, health.spread_over_years]):
        expected = [
            (period, year)
            for period, years in expected_by_period.items()
            for year in years[index]
        ]
        assert_rows(transform(bronze_df).select("country", "year"), expected)


def test_falls_back_to_display_value_only_when_numeric_is_missing(frame):
    cases = [
        ("2", "3"),
        (None, "12,480"),
        ("NaN", " 7 "),
        ("n/a", "4.1 [3.8-4.4]"),
        (None, "<0.1"),
    ]
    bronze_df = frame(
        [
            health_row(numeric=numeric, display_value=display)
            for numeric, display in cases
        ],
        HEALTH_BRONZE,
    )
    assert_rows(
        health.normalise_with_display_fallback(bronze_df).select("value", "value_from"),
        [(2, "numeric"), (12480, "display"), (7, "display"), (0, "none"), (0, "none")],
    )


def test_current_breakdowns_reflect_latest_load(frame):
    versions_by_code = {
        "revised": [
            (1, "PUBLISHED", "9"),
            (2, "PUBLISHED", "3"),
            (2, "PUBLISHED", "4"),
            (3, "DRAFT", "5"),
        ],
        "withdrawn": [(2, "PUBLISHED", "9"), (2, "VOID", None)],
        "restored": [(1, "VOID", "1"), (2, "PUBLISHED", "NaN")],
    }
    rows = [
        health_row(
            gho_code=code,
            ingestion_date=day(load_day),
            publishstate_code=state,
            numeric=numeric,
        )
        for code, versions in versions_by_code.items()
        for load_day, state, numeric in versions
    ]
    current_df = health.get_current_breakdowns(frame(rows, HEALTH_BRONZE)).select(
        "gho_code", "value", "ingestion_date"
    )
    assert_rows(current_df, [("revised", 4, day(2)), ("restored", None, day(2))])


def test_sex_gap_requires_both_sexes_in_same_breakdown(frame):
    cases = [
        ("F", None, "80"),
        ("M", None, "75.5"),
        ("BTSX", None, "78"),
        ("F", "YOUNG", "1"),
    ]
    rows = [
        health_row(sex_code=sex, agegroup_code=age, numeric=numeric)
        for sex, age, numeric in cases
    ]
    assert_rows(
        health.compute_sex_gaps(frame(rows, HEALTH_BRONZE)).select(
            "female", "male", "gap"
        ),
        [(80, 75.5, 4.5)],
    )


def test_economy_excludes_code_families_but_keeps_near_matches(frame):
    codes_by_outcome = {
        "leaks_target": ["SP.DYN.LE00.IN", "SP.DYN.AMRT.FE", "SP.DYN.TO65"],
        "one_sex": ["A.FE", "A.MA", "A.FE.B", "PA.MA.B"],
        "local_currency": ["A.CN", "A.KN", "PA.B", "PX.B"],
        "tag_row": ["#indicator+code"],
        "no_code": [None],
        "kept": ["SPxDYNxLE", "A.FEB", "A.CN.B", "PAB", "a.fe", "A.MA ", " PA.B", ""],
    }
    bronze_df = frame(
        [
            economy_row(indicator_code=code)
            for codes in codes_by_outcome.values()
            for code in codes
        ],
        ECONOMY_BRONZE,
    )
    outcomes_df = bronze_df.select("indicator_code", economy.outcome())
    assert_rows(
        outcomes_df,
        [
            (code, outcome)
            for outcome, codes in codes_by_outcome.items()
            for code in codes
        ],
    )
    assert_rows(
        economy.normalise(bronze_df),
        [(code, "Tractors", "AA", 2010, 1.5) for code in codes_by_outcome["kept"]],
    )


def test_economy_years_must_be_integers_in_range(frame):
    years = [" 2000", "2018", "1999", "2019", "FY2009", "2006-2008", "2006.0", None]
    bronze_df = frame(
        [economy_row(year=year, value="..") for year in years], ECONOMY_BRONZE
    )
    assert_rows(
        economy.normalise(bronze_df).select("year", "value"), [(2000, 0), (2018, 0)]
    )


def test_entity_parsing_handles_missing_fields_and_edge_case_ids(frame):
    entity_maps = [
        '{"9007199254740993": {"name": "A\\u00e9"}, "x": {"code": "XX"}}',
        '{"1": {"name": "cut',
        "{}",
        "",
        None,
    ]
    bronze_df = frame(
        [(text, None, day(1)) for text in entity_maps * 2], OVERDOSE_BRONZE
    )
    assert_rows(
        overdoses.entities(bronze_df),
        [(9007199254740993, "Aé", None), (None, None, "XX")],
    )


def test_points_are_deduplicated_by_latest_timestamp_then_max_value(frame):
    versions = [
        variable("Opioid", "2020-01-01T12:00:00+05:00", (1, 2000, 9.0), (1, 2001, 1.0)),
        variable(
            "Opioid",
            "2020-01-01T08:00:00Z",
            (1, "2000", None),
            (1, "soon", 1.0),
            (None, 2000, 1.0),
        ),
        variable("Opioid", "2020-01-01T07:00:00Z", (1, 2001, 2.0)),
        variable("Opioid", None, (1, 2001, 99.0), (1, 1990, 3.0), (1, 1991, 4.0))
        | {"values": [99.0, 3.0]},
        variable("Opioid", LATE, (1, 2001, 0.0)) | {"values": None},
    ]
    points_df = overdoses.get_latest_points(
        frame([overdose_row({}, version) for version in versions], OVERDOSE_BRONZE)
    )
    earlier_ts = datetime(2020, 1, 1, 7)
    later_ts = datetime(2020, 1, 1, 8)
    assert_rows(
        points_df.selectExpr("year", "CAST(updated_at AS TIMESTAMP_NTZ)", "value"),
        [
            (2000, later_ts, None),
            (2001, earlier_ts, 2),
            (1990, None, 3),
            (1991, None, None),
        ],
    )


def test_reshaping_combines_documents_and_keeps_entities_with_a_code(frame):
    documents = [
        overdose_row(
            {1: ("Aland", "AA"), 2: ("A region", None)},
            variable("Opioid", LATE, (1, 2000, 5), (2, 2000, 6)),
        ),
        overdose_row(
            {1: ("New Aland", "AA")},
            variable("Opioid", EARLY, (1, 2000, 7), (1, 1999, 1), (4, 2000, 1)),
        ),
        overdose_row({3: (None, "CC")}, variable("Alcohol", EARLY, (1, 2000, 2))),
        overdose_row({}, variable("opioid", EARLY, (3, 2018, 8))),
    ]
    renamed_entity_rows = [
        deaths_row(name, "AA", 2000, opioids=5, alcohol=2)
        for name in ("Aland", "New Aland")
    ]
    reshaped_df = overdoses.reshape(frame(documents * 2, OVERDOSE_BRONZE))
    assert reshaped_df.dtypes == frame([], OVERDOSES_SCHEMA).dtypes
    assert_rows(reshaped_df, [*renamed_entity_rows, deaths_row(None, "CC", 2018)])


def test_gold_includes_zeros_in_averages_and_drops_unmatched_rows(frame):
    indicator_rows = [
        *((LIFE_EXPECTANCY, "AA", 2000, value) for value in (0.0, 60.0, 60.0)),
        ("WHS9_93", "BB", 2000, 1.0),
        ("not selected", "CC", 2000, 1.0),
        (DOCTOR_DENSITY, "AA", 2001, 1.0),
        (DOCTOR_DENSITY, None, 2000, 1.0),
    ]
    deaths = [deaths_row("Aland", "AA", 2000, cocaine=3)] * 2
    deaths += [deaths_row(None, "BB", 2000), deaths_row("C", "CC", 2000)]
    means_df = gold.pivot_gold_indicators(frame(indicator_rows, INDICATORS_SCHEMA))
    features_df = gold.all_indicators(means_df, frame(deaths, OVERDOSES_SCHEMA))
    assert (means_df.dtypes, features_df.dtypes) == (
        frame([], GOLD_HEALTH_SCHEMA).dtypes,
        frame([], GOLD_ALL_SCHEMA).dtypes,
    )
    assert_rows(
        means_df.select("country", "year"),
        [("AA", 2000), ("BB", 2000), ("AA", 2001), (None, 2000)],
    )
    assert_rows(
        features_df,
        [gold_row("Aland", 2000, life_expectancy=40, cocaine_deaths=3)] * 2
        + [gold_row(None, 2000)],
    )
