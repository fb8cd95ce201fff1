"""Tests comparing every query that can be expressed in SQL with its reference SQL."""

import pytest

from tests.awkward import make_edge_case_tables
from tests.samples import day, write_export
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    counting_rows,
    run_sql,
)
from vitalake.analytics import queries as analytics
from vitalake.analytics import reports
from vitalake.analytics import sql as analytics_sql
from vitalake.feeds import queries as feeds
from vitalake.feeds import sql as feeds_sql
from vitalake.maintenance import queries as maintenance
from vitalake.maintenance import sql as maintenance_sql
from vitalake.plans import jobs
from vitalake.plans import queries as plans
from vitalake.plans import sql as plans_sql
from vitalake.plans.trial import bronze_paths, create_scratch_lake, restore_tables
from vitalake.quality import queries as quality
from vitalake.quality import sql as quality_sql
from vitalake.sources.datasets import read_table
from vitalake.streaming import queries as streaming
from vitalake.streaming import sql as streaming_sql

REPORT_SQL = {
    feeds.who_normalise: feeds_sql.NORMALISED_HEALTH,
    feeds.wb_normalise: feeds_sql.NORMALISED_ECONOMY,
    feeds.overdoses_reshape: feeds_sql.NORMALISED_OVERDOSES,
    feeds.overdose_entities: feeds_sql.OVERDOSE_ENTITIES,
    feeds.overdose_latest_points: feeds_sql.LATEST_OVERDOSE_POINTS,
    feeds.gold_join: feeds_sql.FEATURE_VIEW,
    feeds.who_every_year: feeds_sql.HEALTH_EXPANDED_BY_YEAR,
    feeds.who_display_fallback: feeds_sql.HEALTH_WITH_DISPLAY_FALLBACK,
    feeds.who_breakdown_latest: feeds_sql.CURRENT_BREAKDOWNS,
    feeds.who_sex_gaps: feeds_sql.SEX_GAPS,
    feeds.feature_descriptions: feeds_sql.FEATURE_DESCRIPTIONS,
    quality.merge_ambiguous_keys: quality_sql.AMBIGUOUS_KEYS,
    quality.merge_change_log: quality_sql.CHANGE_LOG,
    quality.table_profile: quality_sql.COLUMN_PROFILES,
    quality.query_by_path: quality_sql.EXPORT_TOTALS,
    quality.csv_schema_inference: quality_sql.CSV_COLUMN_TYPES,
    quality.json_schema_inference: quality_sql.JSON_MEMBER_TYPES,
    quality.csv_header_drift: quality_sql.HEADER_DRIFT,
    quality.landing_file_check: quality_sql.FILE_STATUS,
    quality.redelivered_files: quality_sql.REDELIVERED_FILES,
    quality.who_reject_reasons: quality_sql.HEALTH_OUTCOMES,
    quality.wb_reject_reasons: quality_sql.ECONOMY_OUTCOMES,
    quality.overdose_document_check: quality_sql.DOCUMENT_ERRORS,
    quality.gold_join_losses: quality_sql.UNMATCHED_KEYS,
    quality.gold_filled_cells: quality_sql.FILLED_CELLS,
    quality.gold_lineage: quality_sql.FILE_CONTRIBUTIONS,
    quality.gold_name_collisions: quality_sql.SHARED_GOLD_KEYS,
    quality.gold_refresh_preview: quality_sql.GOLD_REFRESH_EFFECTS,
    analytics.pivot_all_indicators: analytics_sql.WIDE_COLUMN_TOTALS,
    analytics.revision_history: analytics_sql.VERSION_HISTORY,
    analytics.revision_sizes: analytics_sql.REVISION_SUMMARY,
    analytics.gold_repaired_figures: analytics_sql.IMPUTED_GOLD_INDICATORS,
    analytics.indicator_outliers: analytics_sql.SERIES_OUTLIERS,
    analytics.gold_report: analytics_sql.GOLD_UP_TO_2016,
    analytics.gold_doctors_report: analytics_sql.DOCTORS_UP_TO_2016,
    analytics.gold_first_rows: analytics_sql.FIRST_GOLD_ROWS,
    analytics.indicator_coverage: analytics_sql.INDICATOR_COVERAGE,
    analytics.feature_correlation: analytics_sql.CORRELATION_WITH_LIFE_EXPECTANCY,
    analytics.indicator_pair_correlation: analytics_sql.PAIR_CORRELATIONS,
    analytics.series_gap_fill: analytics_sql.FILLED_SERIES,
    analytics.series_trends: analytics_sql.SERIES_TRENDS,
    analytics.life_expectancy_declines: analytics_sql.LIFE_EXPECTANCY_DECLINES,
    analytics.overdose_life_correlation: analytics_sql.DEATHS_CORRELATION_WITH_LIFE_EXPECTANCY,
    analytics.country_ranks: analytics_sql.COUNTRY_RANKS,
    analytics.region_income_rollup: analytics_sql.REGION_AND_INCOME_SUMMARIES,
    analytics.country_alias_groups: analytics_sql.COUNTRY_ALIAS_GROUPS,
    analytics.redundant_indicator_groups: analytics_sql.REDUNDANT_INDICATOR_GROUPS,
}

JOB_SQL = {
    plans.who_landing_to_bronze: plans_sql.INGESTED_HEALTH_ROWS,
    plans.wb_landing_to_bronze: plans_sql.INGESTED_ECONOMY_ROWS,
    plans.csv_folder_to_bronze: quality_sql.CSV_VALUE_COUNTS,
    plans.who_bronze_to_silver: plans_sql.SILVER_AFTER_HEALTH_LOAD,
    plans.wb_bronze_to_silver: plans_sql.SILVER_AFTER_ECONOMY_LOAD,
    plans.overdoses_bronze_to_silver: plans_sql.OVERDOSES_AFTER_LOAD,
    plans.small_load_merge: plans_sql.SILVER_AFTER_LAST_DAY,
    plans.gold_health_rebuild: plans_sql.GOLD_HEALTH,
    plans.silver_to_gold: plans_sql.GOLD_AFTER_MERGE,
    plans.gold_rerun_unchanged: plans_sql.GOLD_AFTER_MERGE,
    plans.gold_incremental_refresh: plans_sql.GOLD_HEALTH_AFTER_FOUR_RUNS,
    plans.who_landing_to_silver: plans_sql.SILVER_FROM_HEALTH_FILES,
    plans.run_all_sources: plans_sql.GOLD_FROM_ALL_FILES,
    plans.scheduled_refresh: plans_sql.GOLD_AFTER_REFRESH,
    plans.clean_up_and_rerun: plans_sql.TABLE_SIZES_AFTER_CLEAN_UP,
    maintenance.descriptions_merge: maintenance_sql.MERGED_DESCRIPTIONS,
    maintenance.merge_schema_evolution: maintenance_sql.SILVER_WITH_ADDED_DATE,
    maintenance.concurrent_silver_merges: plans_sql.SILVER_AFTER_BOTH_LOADS,
    maintenance.year_partition_backfill: maintenance_sql.SILVER_AFTER_BACKFILL,
    maintenance.bad_load_rollback: maintenance_sql.SILVER_WITH_AND_WITHOUT_SECOND_LOAD,
    maintenance.silver_collapse_repeats: maintenance_sql.SILVER_DEDUPLICATED,
    maintenance.create_and_register_tables: maintenance_sql.TABLE_SIZES_AFTER_SET_UP,
    streaming.bronze_ingest_restart: streaming_sql.RECORDS_PER_FILE_AND_RUN,
    streaming.silver_merge_restart: streaming_sql.SILVER_AFTER_TWO_HEALTH_LOADS,
    streaming.overdoses_successive_loads: streaming_sql.OVERDOSES_AFTER_TWO_LOADS,
    streaming.overdoses_stream_latest: feeds_sql.NORMALISED_OVERDOSES,
    streaming.continuous_silver_latest: streaming_sql.LATEST_ECONOMY_VALUES,
    streaming.stream_gold_health: plans_sql.GOLD_HEALTH,
    streaming.stream_load_counts: streaming_sql.LOAD_COUNTS,
    streaming.stream_drop_redelivered: streaming_sql.DISTINCT_ECONOMY_RECORDS,
    streaming.stream_revision_alerts: streaming_sql.REVISION_ALERTS,
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.mark.parametrize("query", REPORT_SQL | JOB_SQL)
def test_matches_reference_sql(spark, data_dir, query):
    expected = run_sql((REPORT_SQL | JOB_SQL)[query], data_dir)
    assert expected.num_rows
    assert_tables_equal(query(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("query", [*REPORT_SQL, plans.scheduled_refresh])
def test_matches_reference_sql_on_edge_cases(spark, awkward_dir, query):
    assert_matches_sql(
        query(spark, awkward_dir), (REPORT_SQL | JOB_SQL)[query], awkward_dir
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (feeds.gold_join, ["country", "year"]),
        (analytics.gold_report, ["year"]),
        (analytics.gold_first_rows, ["country", "year", "medical_doctors"]),
    ],
)
def test_row_order_matches_reference_sql(spark, awkward_dir, query, columns):
    actual = query(spark, awkward_dir).toArrow()
    expected = run_sql(REPORT_SQL[query], awkward_dir)
    assert actual.select(columns).to_pylist() == expected.select(columns).to_pylist()


def test_daily_merge_does_not_shuffle_silver(spark, data_dir):
    lake = restore_tables(create_scratch_lake(spark), data_dir, "stored_indicators")
    with counting_rows(spark) as row_counts:
        jobs.merge_day(
            spark,
            lake.base_path,
            lake.database,
            day(28),
            bronze_paths=bronze_paths(data_dir),
        )
    assert 0 < row_counts["shuffled"] < row_counts["wrote"] / 5


def test_country_ranks_match_reference_sql_above_window_row_limit(spark, awkward_dir):
    ranks_df = reports.rank_countries(
        read_table(spark, awkward_dir, "stored_indicators"), max_window_rows=2
    )
    assert_matches_sql(ranks_df, analytics_sql.COUNTRY_RANKS, awkward_dir)
