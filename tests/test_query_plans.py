"""Tests for the physical plan properties that determine query cost on a cluster."""

import re

import pytest

from tests.support import get_physical_plan
from vitalake.analytics import queries as analytics
from vitalake.feeds import queries as feeds
from vitalake.quality import queries as quality

MAX_SHUFFLES = {
    feeds.who_normalise: 0,
    feeds.who_every_year: 0,
    feeds.wb_normalise: 0,
    feeds.who_breakdown_latest: 1,
    feeds.overdose_entities: 1,
    feeds.gold_join: 2,
    quality.gold_join_losses: 1,
    quality.merge_change_log: 1,
    analytics.gold_first_rows: 0,
    analytics.series_gap_fill: 2,
    analytics.series_trends: 2,
    analytics.revision_history: 2,
    analytics.country_ranks: 3,
}


@pytest.mark.parametrize("query", MAX_SHUFFLES)
def test_plan_limits_shuffles_and_has_no_python_udf_cross_join_or_single_partition(
    spark, data_dir, query
):
    plan = get_physical_plan(query(spark, data_dir))
    assert len(re.findall(r"\bExchange\b", plan)) <= MAX_SHUFFLES[query]
    assert not re.search("EvalPython|Cartesian|NestedLoop|SinglePartition", plan)


def test_who_normalise_prunes_columns_and_pushes_down_filter(spark, data_dir):
    _, _, scan = get_physical_plan(feeds.who_normalise(spark, data_dir)).partition(
        "PushedFilters"
    )
    pushed_filters, _, read_schema = scan.partition("ReadSchema")
    assert "EqualTo(publishstate_code,PUBLISHED)" in pushed_filters
    assert read_schema.count(":string") == 7


def test_gold_join_pushes_down_indicator_filter(spark, data_dir):
    assert "In(indicator, [BX.TRF.PWKR.CD.DT," in get_physical_plan(
        feeds.gold_join(spark, data_dir)
    )
