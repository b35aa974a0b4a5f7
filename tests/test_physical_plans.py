"""Tests for the physical plan properties that the queries rely on at scale."""

from __future__ import annotations

import re

import pytest

from tests.plan_text import get_formatted_plan, get_shuffle_schemas, written_plans
from tests.settings import LARGE_SCALE_CONF
from wingbeat.plans import delays, music, trips
from wingbeat.plans.catalogue import get_named_queries

REPORTS = {
    name: query
    for name, query in get_named_queries().items()
    if query.__module__ in (trips.__name__, delays.__name__, music.__name__)
}


def get_scan_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<(.*)>", plan)


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, sample_dir, name):
    plan = get_formatted_plan(REPORTS[name](spark, sample_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_two_leg_average_uses_single_filtered_scan_without_join(spark, sample_dir):
    plan = get_formatted_plan(trips.two_leg_average(spark, sample_dir))
    [columns] = get_scan_schemas(plan)
    assert "carrier" not in columns and "record_id" not in columns
    for pushed_filter in (
        "EqualTo(origin,ORD)",
        "EqualTo(dest,JFK)",
        "LessThanOrEqual(flight_year,2008)",
    ):
        assert pushed_filter in plan
    assert "Join" not in plan


def test_monthly_pattern_pushes_down_year_filter(spark, sample_dir):
    plan = get_formatted_plan(delays.monthly_delay_pattern(spark, sample_dir))
    assert "EqualTo(flight_year,2008)" in plan
    assert [columns.count(":") for columns in get_scan_schemas(plan)] == [5]


def test_top_genres_prunes_user_id_and_uses_top_k_sort(spark, sample_dir):
    plan = get_formatted_plan(music.top_genres(spark, sample_dir))
    assert "song_id:string,listen_count:int" in get_scan_schemas(plan)
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_formatted_plan(music.top_artists_per_genre(spark, sample_dir))
    assert "row_number(), 5, Partial" in plan


@pytest.mark.parametrize(
    "query",
    [
        trips.hub_daily_connections,
        trips.approx_hub_delay_quantiles,
        trips.two_leg_all_routes,
        trips.three_leg_delay,
    ],
)
def test_network_reports_scan_flights_once(spark, awkward_dir, query):
    with written_plans() as plans:
        plans.append(get_formatted_plan(query(spark, awkward_dir)))
    assert len(re.findall(r"Location: .*/flights\.parquet", "".join(plans))) == 1


def test_daily_connections_does_not_aggregate_in_scan_stage(spark, awkward_dir):
    plan = get_formatted_plan(trips.hub_daily_connections(spark, awkward_dir))
    assert plan.index(") Exchange") < plan.index(") HashAggregate")


@pytest.mark.parametrize(
    "query",
    [
        trips.hub_daily_connections,
        trips.approx_hub_delay_quantiles,
        trips.two_leg_all_routes,
    ],
)
def test_network_reports_shuffle_flights_before_explode(spark, awkward_dir, query):
    with written_plans() as plans:
        plans.append(get_formatted_plan(query(spark, awkward_dir)))
    operators = re.findall(r"\) (Exchange|Generate|HashAggregate)", plans[0])
    assert operators[:4] == ["Exchange", "Generate", "HashAggregate", "HashAggregate"]


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["small", "large"])
def test_daily_connections_shuffles_once_per_sweep(
    spark, awkward_dir, configure, settings
):
    configure(settings)
    assert (
        get_formatted_plan(trips.hub_daily_connections(spark, awkward_dir)).count(
            ") Exchange"
        )
        == 2
    )


def test_favourite_genres_shuffles_full_user_id_only_with_total(
    spark, awkward_dir, as_if_large
):
    shuffle_schemas = get_shuffle_schemas(
        music.listener_favourite_genre(spark, awkward_dir)
    )
    schemas_with_user_id = [
        columns for columns in shuffle_schemas if "user_id:string" in columns
    ]
    assert schemas_with_user_id and all(
        "total:bigint" in columns for columns in schemas_with_user_id
    )


def test_favourite_genres_shuffles_listener_genres_once(spark, awkward_dir):
    shuffle_schemas = get_shuffle_schemas(
        music.listener_favourite_genre(spark, awkward_dir)
    )
    assert (
        sum(
            "genre" in columns and "song_id" not in columns
            for columns in shuffle_schemas
        )
        == 1
    )
