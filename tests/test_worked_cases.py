"""Edge-case tests for queries, using small synthetic inputs and hand-calculated expected results."""

from datetime import datetime

import pytest

from tests.samples import (
    day,
    deaths_row,
    economy_row,
    gold_row,
    health_row,
    overdose_row,
    variable,
    write_export,
)
from tests.support import assert_rows
from vitalake.analytics import queries as analytics
from vitalake.feeds import queries as feeds
from vitalake.maintenance import queries as maintenance
from vitalake.plans import queries as plans
from vitalake.quality import queries as quality
from vitalake.schemas import DOCTOR_DENSITY
from vitalake.schemas import LIFE_EXPECTANCY as LIFE


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that runs a query on a dataset containing only the given tables."""
    return lambda query, **tables: query(spark, write_export(tmp_path, **tables))


def make_series_rows(
    indicator: str, country: str | None, *values: float | None
) -> list[tuple]:
    """Build silver rows for consecutive years starting at 2000, skipping years whose value is None."""
    return [
        (indicator, country, 2000 + offset, value)
        for offset, value in enumerate(values)
        if value is not None
    ]


def files(*contents: str) -> list[tuple]:
    return [
        (f"{i}.txt", datetime(2024, 4, 1), content)
        for i, content in enumerate(contents)
    ]


def assert_close(df, expected: list[tuple]) -> None:
    assert sorted(map(tuple, df.collect()), key=repr) == [
        pytest.approx(row) for row in sorted(expected, key=repr)
    ]


def test_who_landing_to_silver_drops_hxl_row_and_keeps_duplicate_keys(ask):
    landing_files = files(
        "GHO (CODE),PUBLISHSTATE (CODE),YEAR (CODE),COUNTRY (CODE),SEX (CODE),Display Value,Numeric\n"
        "#indicator+code,#status+code,,#country+code,#sex+code,,#indicator+value+num\n"
        'A,PUBLISHED,2011,AA,BTSX,"12,500",12500\nA,PUBLISHED,2011,AA,BTSX,"1,250",1250\n'
        "B,PUBLISHED,2000,AA,,3,3\nB,PUBLISHED,2000,AA,,3,3\nC,PUBLISHED,2004,AA,,1,1\nC,PUBLISHED,2005,AA,,2,2\n"
    )
    assert ask(plans.who_landing_to_bronze, who_files=landing_files).count() == 7
    assert_rows(
        ask(plans.who_landing_to_silver, who_files=landing_files).drop("country"),
        [
            ("A", 2011, 12500),
            ("A", 2011, 1250),
            ("B", 2000, 3),
            ("B", 2000, 3),
            ("C", 2004, 1),
            ("C", 2005, 2),
        ],
    )


def test_who_normalise_filters_rows_and_splits_year_ranges(ask):
    rows = [
        health_row(gho_code="#indicator+code"),
        health_row(gho_code="WHOSIS_000015"),
        health_row(),
    ]
    rows.append(
        health_row(
            gho_code="H2", year_code="2007-2009", sex_code="BTSX", numeric="40.25"
        )
    )
    assert_rows(
        ask(feeds.who_normalise, who_bronze=rows),
        [
            ("H1", "Beds", "AA", 2010, 1.5),
            ("H2", "Beds", "AA", 2007, 40.25),
            ("H2", "Beds", "AA", 2009, 40.25),
        ],
    )


def test_wb_normalise_drops_hxl_rows_and_out_of_range_years(ask):
    rows = [
        economy_row(indicator_code="#indicator+code"),
        economy_row(),
        economy_row(year="1999"),
    ]
    rows.append(economy_row(country_iso3="BB", year="2018", value="250000"))
    assert_rows(
        ask(feeds.wb_normalise, wb_bronze=rows),
        [
            ("E.1", "Tractors", "AA", 2010, 1.5),
            ("E.1", "Tractors", "BB", 2018, 250_000),
        ],
    )


def test_pivot_fills_missing_values_with_zero(ask):
    rows = (
        make_series_rows("a", "AA", -2, -4)
        + make_series_rows("a", "AA", -6)
        + make_series_rows("A", None, 5)
        + make_series_rows("A", None, 0)
    )
    totals_df = ask(analytics.pivot_all_indicators, stored_indicators=rows)
    assert_rows(totals_df, [("a", 3, 2, -8, 0), ("A", 3, 1, 2.5, 2.5)])


def test_revision_history_adds_version_for_reverted_value_but_not_redelivery(ask):
    deliveries = [(1, "5"), (2, "5.0"), (3, "6"), (3, "7"), (4, "NaN"), (5, " 5")]
    rows = [
        economy_row(ingestion_date=day(day_number), value=value)
        for day_number, value in deliveries
    ]
    assert_rows(
        ask(analytics.revision_history, wb_bronze=rows).drop(
            "indicator", "country", "year"
        ),
        [(1, 5, day(1), day(3)), (2, 7, day(3), day(5)), (3, 5, day(5), None)],
    )


def test_revision_sizes_are_relative_to_larger_value(ask):
    values_by_country = {
        "UP": [50, 100],
        "DOWN": [100, 75],
        "BACK": [1, 9, 1],
        "ONCE": [3],
    }
    rows = [
        economy_row(
            country_iso3=country, value=str(value), ingestion_date=day(day_number)
        )
        for country, values in values_by_country.items()
        for day_number, value in enumerate(values, 1)
    ]
    assert_rows(
        ask(
            analytics.revision_sizes,
            wb_bronze=[*rows, economy_row(indicator_code="E.2")],
        ),
        [("E.1", 4, 1, 1, 0.125, 0.375), ("E.2", 1, 0, 0, None, None)],
    )


def test_repair_interpolates_zeros_and_unit_errors(ask):
    repaired_df = ask(
        analytics.gold_repaired_figures,
        stored_indicators=make_series_rows(LIFE, "AA", 60, 0, 62, 63_000, 64, 65),
    )
    assert_rows(
        repaired_df.select(
            "year", "life_expectancy", "medical_doctors", "estimated_figures"
        ),
        [
            (
                2000 + offset,
                min(60 + offset, 65),
                None,
                int(offset in (1, 3) or offset > 5),
            )
            for offset in range(19)
        ],
    )


def test_outliers_require_five_values_and_use_interpolated_median(ask):
    rows = make_series_rows("X", "FOUR", 10, 11, 12, 900, 0) + make_series_rows(
        "X", "FIVE", 10, 11, 12, 13, 900
    )
    rows += make_series_rows("X", "SIX", 10, 11, 12, 14, 15, 900) + make_series_rows(
        "X", "HALF", 10, 10, 10, 10, 15
    )
    assert_rows(
        ask(analytics.indicator_outliers, stored_indicators=rows),
        [("X", "FIVE", 2004, 900, 12, 1), ("X", "SIX", 2005, 900, 13, 2)],
    )


def test_gold_first_rows_sorts_by_code_point_and_keeps_duplicates(ask):
    expected = [
        gold_row(None, 2018),
        gold_row("B", 2000),
        gold_row("B", 2001, gdp_capita=1),
    ]
    expected += [gold_row("B", 2001, life_expectancy=1)] * 6 + [gold_row("a", 2000)]
    assert (
        ask(
            analytics.gold_first_rows,
            stored_gold=[gold_row("a", 2001), *expected[::-1]],
        ).collect()
        == expected
    )


def test_doctors_report_sorts_by_year_and_excludes_years_after_2016(ask):
    year_by_country = {"A": 2016, "B": 2017, "C": 2000, "D": 2009}
    rows = [
        gold_row(country, year, medical_doctors=1)
        for country, year in year_by_country.items()
    ]
    assert ask(analytics.gold_doctors_report, stored_gold=rows).collect() == [
        ("C", 1),
        ("D", 1),
        ("A", 1),
    ]


def test_coverage_counts_distinct_valid_country_years(ask):
    rows = (
        make_series_rows("X", "AA", 1, 0, 2) * 2
        + make_series_rows("X", None, 1)
        + make_series_rows("Y", "BB", 1, 1)
        + make_series_rows("Z", "AA", 0)
    )
    assert_rows(
        ask(
            analytics.indicator_coverage,
            stored_indicators=rows,
            stored_descriptions=[("X", "B"), ("X", "a")],
        ),
        [
            ("X", "a", 7, 2, 1, 2, 2000, 2002, 0.5),
            ("Y", None, 2, 0, 1, 2, 2000, 2001, 0.5),
            ("Z", None, 1, 1, 0, 0, None, None, 0),
        ],
    )


def test_feature_correlation_requires_thirty_pairs(ask):
    rows = [
        (indicator, f"C{i}", 2000, value)
        for i in range(30)
        for indicator, value in [
            (LIFE, 50 + i),
            ("THIRTY", 99 - 2 * i),
            ("ONE_SHORT", i),
            ("FLAT", 4),
        ]
    ]
    assert_close(
        ask(analytics.feature_correlation, stored_indicators=rows),
        [("THIRTY", 30, -1), ("FLAT", 30, None)],
    )


def test_overdose_correlation_requires_five_years_with_both_values(ask):
    overdose_rows = [
        deaths_row(
            "Aland", "AA", 2000 + offset, opioids=opioids, alcohol=offset, cocaine=3
        )
        for offset, opioids in enumerate([1, 3, 2, 5, 4, 99])
    ]
    indicator_rows = make_series_rows(LIFE, "AA", 61, 62, 63, 64, 65)
    assert_close(
        ask(
            analytics.overdose_life_correlation,
            stored_indicators=indicator_rows,
            stored_overdoses=overdose_rows,
        ),
        [("AA", "opioids_deaths", 5, 0.8), ("AA", "cocaine_deaths", 5, None)],
    )


def test_gap_fill_interpolates_interior_gaps_and_carries_edge_values(ask):
    filled_df = ask(
        analytics.series_gap_fill,
        stored_indicators=make_series_rows("X", "AA", None, 10, 0, None, 16),
    )
    expected = [
        (10, "carried"),
        (10, "observed"),
        (12, "interpolated"),
        (14, "interpolated"),
        (16, "observed"),
    ]
    assert (
        filled_df.orderBy("year").select("value", "origin").collect()
        == expected + [(16, "carried")] * 14
    )


def test_trend_requires_three_values_and_does_not_fill_missing_years(ask):
    rows = (
        make_series_rows("X", "TWO", 1, 2, 0)
        + make_series_rows("X", "GAP", 1, 2, None, 11)
        + make_series_rows("X", "FLAT", 0.5, 0.5, 0.5)
    )
    assert_close(
        ask(analytics.series_trends, stored_indicators=rows),
        [
            ("X", "GAP", 3, 2000, 2003, 1, 11, 3.5),
            ("X", "FLAT", 3, 2000, 2002, 0.5, 0.5, 0),
        ],
    )


def test_decline_ends_at_gap_or_unchanged_value(ask):
    rows = make_series_rows(LIFE, "GAP", 70, 69, 0, 67, 66, 64) + make_series_rows(
        LIFE, "STILL", 70, 69, 69, 68
    )
    rows += make_series_rows(
        LIFE, "TWICE", 70, 69, 68, 67, 71, 70, 60
    ) + make_series_rows("X", "AA", 3, 2, 1)
    assert_rows(
        ask(analytics.life_expectancy_declines, stored_indicators=rows),
        [
            ("GAP", 2003, 2005, 2, 3),
            ("TWICE", 2000, 2003, 3, 3),
            ("TWICE", 2004, 2006, 2, 11),
        ],
    )


def test_region_rollup_uses_most_frequent_code_and_interpolated_median(ask):
    codes = [
        ("AA", "N", "LOW"),
        ("AA", "S", None),
        ("BB", "S", "LOW"),
        ("BB", "N", None),
        ("BB", "N", None),
    ]
    bronze_rows = [
        health_row(country_code=c, region_code=r, worldbankincomegroup_code=i)
        for c, r, i in codes
    ]
    rows = (
        make_series_rows("X", "AA", 1)
        + make_series_rows("X", "BB", 2)
        + make_series_rows("X", "CC", 9)
        + make_series_rows("X", "DD", 0)
    )
    assert_rows(
        ask(
            analytics.region_income_rollup,
            stored_indicators=rows,
            who_bronze=bronze_rows,
        ).drop("indicator", "year"),
        [
            ("world", None, None, 3, 4, 2),
            ("region_income", "N", "LOW", 2, 1.5, 1.5),
            ("region", "N", None, 2, 1.5, 1.5),
            ("income", None, "LOW", 2, 1.5, 1.5),
            *(
                (level, None, None, 1, 9, 9)
                for level in ("region_income", "region", "income")
            ),
        ],
    )


def test_duplicate_source_keys_are_ambiguous_only_when_they_match_target(ask):
    source_rows = [
        health_row(year_code="2000-2000"),
        health_row(year_code="2000", numeric="2"),
    ]
    source_rows += [health_row(year_code="2001"), health_row(year_code="2002-2002")]
    source_rows += [health_row(year_code="2000-2000", country_code=None)]
    target_rows = make_series_rows("H1", "AA", 1, 1) * 2 + make_series_rows(
        "H1", None, 1
    )
    ambiguous_keys_df = ask(
        quality.merge_ambiguous_keys,
        who_bronze=source_rows,
        stored_indicators=target_rows,
    )
    assert_rows(ambiguous_keys_df, [("H1", "AA", 2000, 3, 2, 2)])


def test_commas_quotes_and_spaces_round_trip_through_csv_and_table(ask):
    rows = [
        economy_row(country_name=' a,"b" ', indicator_name="é😀"),
        economy_row(country_name=None, indicator_name="#n", indicator_code="#c"),
        economy_row(ingestion_date=day(2)),
    ]
    totals = [(day(1), 2, 1, 11), (day(2), 1, 0, 13)]
    expected = [(storage, *row) for storage in ("csv", "table") for row in totals]
    assert_rows(ask(quality.query_by_path, wb_bronze=rows), expected)


def test_json_schema_inference_widens_types_across_valid_documents(ask):
    landing_files = files(
        '{"o": {}, "l": [], "b": true, "i": 1, "d": 1, "m": 1, "n": null}\n\n{"cut": 1',
        '{"o": null, "i": -9223372036854775808, "d": 1e3, "m": "1", "I": 9223372036854775808}',
    )
    assert_rows(
        ask(quality.json_schema_inference, overdose_files=landing_files),
        [("o", "struct", 1), ("l", "array", 1), ("b", "boolean", 1), ("i", "bigint", 2)]
        + [
            ("d", "double", 2),
            ("m", "string", 2),
            ("n", "string", 0),
            ("I", "double", 1),
        ],
    )


def test_header_drift_counts_each_file_once_and_ignores_empty_files(ask):
    assert_rows(
        ask(
            quality.csv_header_drift,
            wb_files=files('\r\nA (x),"B,b",,A (x)\r\n1', '"B,b"', "\n"),
        ),
        [("wb", "A (x)", "A_x", 1, 1, 1, 4), ("wb", "B,b", "B,b", 2, 0, 1, 2)],
    )


def test_document_check_counts_multiple_errors_per_variable(ask):
    valid_var = variable("Opioid", "2020-01-01T00:00:00Z", (1, 2000, 5))
    invalid_var = variable("Opioid", None, (2, 2000, 5)) | {"years": []}
    rows = [
        overdose_row({1: ("Aland", "AA")}, valid_var, invalid_var),
        ("{", overdose_row({}, valid_var)[1], day(1)),
    ]
    assert_rows(
        ask(
            quality.overdose_document_check,
            overdose_bronze=[*rows, ("{}", None, day(2))],
        ),
        [(day(1), 2, 1, 0, 3, 1, 1, 2), (day(2), 1, 0, 1, 0, 0, 0, 0)],
    )


def test_join_losses_report_missing_side(ask):
    indicator_rows = (
        make_series_rows(LIFE, "AA", 0, 0) * 2
        + make_series_rows(LIFE, None, 1)
        + make_series_rows("X", "BB", 1)
    )
    overdose_rows = [deaths_row("Aland", "AA", 2000), deaths_row(None, "BB", 2000)]
    assert_rows(
        ask(
            quality.gold_join_losses,
            stored_indicators=indicator_rows,
            stored_overdoses=overdose_rows,
        ),
        [
            ("AA", 2001, "overdoses", 2),
            (None, 2000, "overdoses", 1),
            ("BB", 2000, "indicators", 1),
        ],
    )


def test_gold_values_are_classified_as_missing_zero_mixed_or_nonzero(ask):
    rows = (
        make_series_rows(LIFE, "ZERO", 0)
        + make_series_rows(LIFE, None, 0)
        + make_series_rows(LIFE, None, 7)
        + make_series_rows(LIFE, "REAL", 7) * 2
    )
    counts_df = ask(
        quality.gold_filled_cells,
        stored_indicators=rows + make_series_rows(DOCTOR_DENSITY, "DD", 1),
    )
    counts_by_indicator = {
        indicator: counts for _, indicator, *counts in counts_df.collect()
    }
    assert (counts_by_indicator.pop(LIFE), counts_by_indicator.pop(DOCTOR_DENSITY)) == (
        [1, 1, 1, 1],
        [3, 0, 0, 1],
    )
    assert list(counts_by_indicator.values()) == [[4, 0, 0, 0]] * 8


def test_name_collisions_include_only_codes_present_in_gold(ask):
    indicator_rows = make_series_rows(LIFE, "AA", 1, 1) + make_series_rows(
        LIFE, "BB", 1
    )
    overdose_rows = [
        deaths_row(name, code, year)
        for name in ("Twin", None)
        for code in ("AA", "BB")
        for year in (2000, 2001)
    ]
    collisions_df = ask(
        quality.gold_name_collisions,
        stored_indicators=indicator_rows,
        stored_overdoses=overdose_rows * 2,
    )
    assert_rows(collisions_df, [("Twin", 2000, 2, "AA", "BB")])


def test_refresh_preview_distinguishes_filled_erased_and_revised_values(ask):
    gold_rows = [
        gold_row(name, 2000, life_expectancy=69, gdp_capita=5, opioids_deaths=4)
        for name in ("Aland", "Bland")
    ]
    preview_df = ask(
        quality.gold_refresh_preview,
        stored_indicators=make_series_rows(LIFE, "AA", 70)
        + make_series_rows(DOCTOR_DENSITY, "AA", 2),
        stored_overdoses=[deaths_row("Aland", "AA", 2000, opioids=4)],
        stored_gold=gold_rows,
    )
    assert_rows(
        preview_df.filter("filled + erased + revised > 0").drop("year"),
        [
            ("medical_doctors", 1, 1, 0, 0),
            ("gdp_capita", 1, 0, 1, 0),
            ("life_expectancy", 1, 0, 0, 1),
        ],
    )


def test_lineage_file_contributions_sum_to_gold_mean(ask):
    header = "Country ISO3,Year,Indicator Code,Value\n"
    row_template = "AA,2000,NY.GDP.PCAP.CD,{}\n"
    landing_files = files(
        header + row_template.format(9) + row_template.format("..") + "AA,2000,E.1,5",
        header + row_template.format(3),
    )
    assert_rows(
        ask(quality.gold_lineage, wb_files=landing_files).drop(
            "indicator", "country", "year"
        ),
        [("wb", "0.txt", 2, 1, 4, 3), ("wb", "1.txt", 1, 0, 4, 1)],
    )


def test_deduplication_includes_zeros_in_mean_and_groups_null_countries(ask):
    rows = (
        make_series_rows("X", None, 0)
        + make_series_rows("X", None, 3)
        + make_series_rows("X", "AA", 2) * 3
        + make_series_rows("x", "AA", 5)
    )
    assert_rows(
        ask(maintenance.silver_collapse_repeats, stored_indicators=rows),
        [("X", None, 2000, 1.5, 2), ("X", "AA", 2000, 2, 3), ("x", "AA", 2000, 5, 1)],
    )
