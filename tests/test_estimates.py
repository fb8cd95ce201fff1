"""Tests for approximate distinct counts and quantiles against exact results."""

from bisect import bisect_left, bisect_right

import numpy as np

from tests.samples import day, health_row, write_export
from vitalake.analytics import queries


def test_approx_reach_is_within_tolerance_with_overlapping_loads(spark, tmp_path):
    high_cardinality_rows = [
        health_row(
            gho_code="wide",
            country_code=f"C{country_id}",
            year_code=str(year),
            ingestion_date=day(load_day),
        )
        for load_day, country_ids in [(1, range(6000)), (2, range(3000, 9000))]
        for country_id in country_ids
        for year in (2000, 2001, 2002)
    ]
    pairs = [
        ("A", "B2000"),
        ("AB", "2000"),
        ("a", None),
        ("", ""),
        (None, "2000"),
        ("A", "B2000"),
    ]
    edge_case_rows = [
        health_row(gho_code="odd", country_code=country, year_code=year)
        for country, year in pairs
    ]
    null_country_rows = [
        health_row(gho_code=code, country_code=None)
        for code in ("regional", "#tag", None)
    ]
    reach_df = queries.approx_indicator_reach(
        spark,
        write_export(
            tmp_path,
            who_bronze=high_cardinality_rows + edge_case_rows + null_country_rows,
        ),
    )

    counts_by_indicator = {
        indicator: counts for indicator, *counts in reach_df.collect()
    }
    row_count, country_count, country_period_count = counts_by_indicator.pop("wide")
    assert counts_by_indicator == {"odd": [6, 4, 3], "regional": [1, 0, 0]}
    assert row_count == len(high_cardinality_rows)
    assert abs(country_count / 9000 - 1) < 0.05
    assert abs(country_period_count / 27_000 - 1) < 0.05


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, tmp_path):
    values_by_indicator = {
        "skewed": np.random.default_rng(8)
        .lognormal(0, 3, 60_000)
        .astype("float32")
        .tolist(),
        "tied": [-1.0] * 70 + [2.0] * 30,
        "single": [5.0],
    }
    rows = [
        (name, None, 2000, value)
        for name, values in values_by_indicator.items()
        for value in [*values, 0.0]
    ]
    export_dir = write_export(
        tmp_path, stored_indicators=[*rows, ("only zeros", "AA", 2000, 0.0)]
    )
    actual = queries.approx_indicator_quantiles(spark, export_dir).collect()

    assert sorted(row.indicator for row in actual) == sorted(values_by_indicator)
    for name, count, min_value, *estimates, max_value in actual:
        sorted_values = sorted(values_by_indicator[name])
        assert (count, min_value, max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for quantile, estimate in zip(
            [0.05, 0.25, 0.5, 0.75, 0.95], estimates, strict=True
        ):
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            tolerance = count / 1000 + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance
