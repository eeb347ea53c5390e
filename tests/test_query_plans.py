"""Test the query plan properties that the jobs depend on at scale."""

import re
from collections import Counter

import pytest

from simtally import Tables
from simtally.history.cube import activation_cube
from simtally.history.estimates import approx_master_coverage
from simtally.history.facts import primary_history_pairs
from simtally.models.sampling import audit_sample
from simtally.plans import cleaning, primary, secondary
from simtally.quality.feeds import validate_feed_rows, feed_validation, misfiled_sims
from simtally.quality.identity import unmatched_id_suggestions
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_definition,
    executed_plans,
    get_query_plan,
    session_conf,
)


@pytest.fixture
def plan(spark, awkward_dir):
    def explain_job(job, **conf):
        with session_conf(
            spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"} | conf
        ):
            return get_query_plan(job(spark, awkward_dir))

    return explain_job


def count_nodes(plan_text, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan_text, re.MULTILINE))


def test_prior_year_date_filter_is_pushed_down(spark, plan):
    pushed_filters = "GreaterThanOrEqual(activation_date,2024-03-01), LessThan(activation_date,2024-03-10)"
    with session_conf(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        with executed_plans(spark) as plans:
            plan(primary.country_yoy)
    assert [
        pushed_filters in plan_text for plan_text in plans if "eu_history" in plan_text
    ] == [True]


def test_both_years_share_one_master_scan(plan):
    no_skew_conf = {"spark.simtally.join.rowsPerTask": "1e9"}
    assert plan(primary.country_yoy, **no_skew_conf).count("eu_master.parquet") == 1
    assert count_nodes(plan(primary.country_yoy), "SortMergeJoin") == 1


@pytest.mark.parametrize("broadcast_ids, master_scans", [("1000000", 1), ("0", 2)])
def test_country_yoy_scans_each_table_at_most_twice(
    spark, data_dir, broadcast_ids, master_scans
):
    conf = {
        "spark.simtally.join.broadcastIds": broadcast_ids,
        "spark.sql.adaptive.enabled": "false",
    }
    with session_conf(spark, conf), executed_plans(spark) as plans:
        primary.country_yoy(spark, data_dir / "sf0.001").collect()
    scans = re.findall(
        r"Location: .*/(\w+)\.parquet]\n(?:Pushed.*\n)?ReadSchema: struct<\w",
        "".join(plans),
    )
    assert Counter(scans) == {"eu_feed": 2, "eu_history": 1, "eu_master": master_scans}


def test_facts_join_shuffles_each_table_once_and_preaggregates_only_skewed_keys(plan):
    plan_text = plan(
        lambda spark, source_dir: primary_history_pairs(Tables.open(spark, source_dir))
    )
    shuffle_keys = [
        re.sub(r"#\d+|, 8", "", match)
        for match in re.findall(r"hashpartitioning\((.*?)\)", plan_text)
    ]
    assert Counter(shuffle_keys) == {
        "sim_no": 2,
        "sim_no, activation_date": 1,
        "sim_no, country, group_name": 1,
    }
    assert count_nodes(plan_text, "Union") == 2


def test_scans_prune_unused_columns(plan):
    assert "ReadSchema: struct<ga_date:string>" in plan(primary.daily_summary)
    assert "ReadSchema: struct<group_name:string>" in plan(cleaning.normalize_label)


def test_join_null_filter_does_not_repeat_id_cleaning(plan):
    plan_text = plan(
        primary.primary_detail, **{"spark.simtally.join.rowsPerTask": "1e9"}
    )
    assert "PushedFilters: [IsNotNull(sim_no)]" in plan_text
    assert plan_text.count("RLIKE(sim_no") == 1


@pytest.mark.parametrize("rows_per_task", ["20", "1e9"])
def test_fallback_lookup_shuffles_each_master_once(plan, rows_per_task):
    plan_text = plan(
        secondary.fallback_lookup, **{"spark.simtally.join.rowsPerTask": rows_per_task}
    )
    assert plan_text.count("usa_master.parquet") == 1
    assert (
        count_nodes(plan_text, "Exchange"),
        count_nodes(plan_text, "ReusedExchange"),
    ) == (3, 1)


def test_crosstab_shuffles_history_once(plan):
    plan_text = plan(secondary.market_pivot_fixed)
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput(.*)", plan_text, re.M)
    history_shuffles = [
        columns
        for columns in shuffle_inputs
        if "sim_no" in columns and "activation_date" in columns
    ]
    # The extra shuffle contains only partial sums for the skewed keys.
    assert sorted("sum#" in columns for columns in history_shuffles) == [False, True]


def test_validation_scans_each_master_and_history_once(plan):
    plan_text = plan(
        lambda spark, source_dir: validate_feed_rows(Tables.open(spark, source_dir))
    )
    assert (
        plan_text.count("usa_master.parquet"),
        plan_text.count("usa_history.parquet"),
    ) == (1, 1)


def test_validation_prefilters_masters_and_histories_when_feeds_exceed_broadcast_threshold(
    spark, awkward_dir
):
    feed_row_count = Tables.open(spark, awkward_dir).feed("EU", "USA", "THA").count()
    conf = {"spark.simtally.join.broadcastIds": str(feed_row_count // 2)}
    with session_conf(spark, conf), executed_plans(spark) as plans:
        result_df = feed_validation(spark, awkward_dir)
    assert_matches_definition(feed_validation, result_df, awkward_dir)
    assert {
        "LeftSemi" in plan_text
        for plan_text in plans
        if "usa_history.parquet" in plan_text
    } == {True}


@pytest.mark.parametrize(
    "job",
    [
        feed_validation,
        misfiled_sims,
        secondary.fallback_lookup,
        secondary.market_detail,
    ],
)
def test_higher_lookup_parallelism_preserves_results_and_caller_session(
    spark, awkward_dir, job
):
    with session_conf(
        spark, LARGE_SCALE_CONF | {"spark.simtally.join.idsPerTask": "10"}
    ):
        original_conf = spark.conf.getAll
        with executed_plans(spark) as plans:
            result_df = job(spark, awkward_dir)
        assert spark.conf.getAll == original_conf
        assert_matches_definition(job, result_df, awkward_dir)
    [lookup_plan] = [
        plan_text for plan_text in plans if "usa_master.parquet" in plan_text
    ]
    assert min(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", lookup_plan))) > 8
    assert result_df.sparkSession is spark
    assert (
        spark.sql("SHOW VIEWS IN global_temp")
        .where("namespace = 'global_temp'")
        .isEmpty()
    )


def test_audit_sample_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 25, Partial", plan(audit_sample))


@pytest.mark.parametrize(
    "job",
    [
        primary.country_yoy,
        primary.enrich_master,
        secondary.market_detail,
        secondary.market_pivot_fixed,
        activation_cube,
        approx_master_coverage,
        unmatched_id_suggestions,
    ],
)
def test_large_scale_plans_avoid_broadcasts_cross_joins_and_python_udfs(plan, job):
    assert not re.search("Broadcast|Cartesian|Python|Pandas|Arrow", plan(job))
