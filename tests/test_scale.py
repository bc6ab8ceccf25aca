"""Test operator scalability on large, skewed data: partitioning, parallelism and query plans."""

import random
import re
import uuid
from collections import Counter
from itertools import accumulate
from math import ceil

import pytest
from pyspark.sql.functions import col, spark_partition_id

from strongroom import queries, session
from strongroom.learning import quality_rules
from strongroom.operators import ordered, profiles
from strongroom.operators.joins import skew_safe_join
from strongroom.schema import TEXT, Entity, TableSpec, partition_by_day
from strongroom.session import cached, measured
from tests.support.rows import assert_rows_equal, create_dataframe, collect_rows

GROUPED_SCHEMA = {"group": "string", "place": "bigint", "value": "bigint"}
GROUP_SIZES = {"a": 1, "b": 2, "hot": 3000, "i": 7, "warm": 900, "z": 20}
TICKETS = Entity("tickets", {"ticket_id": TEXT, "state": TEXT}, (), ())


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def groups():
    rng = random.Random(3)
    return {
        group: [rng.randrange(-50, 2000) for _ in range(size)]
        for group, size in GROUP_SIZES.items()
    }


@pytest.fixture
def grouped_rows(spark, groups, many_tasks):
    rows = [
        (group, position, value)
        for group, values in groups.items()
        for position, value in enumerate(values)
    ]
    return create_dataframe(
        spark, GROUPED_SCHEMA, random.Random(4).sample(rows, len(rows))
    )


def test_running_totals_carry_across_partitions(grouped_rows, groups):
    totals_df = ordered.with_running_total(
        grouped_rows, ["group"], ["place"], "value", "total"
    )
    expected = [
        (group, *total)
        for group, values in groups.items()
        for total in enumerate(accumulate(values))
    ]
    assert_rows_equal(totals_df.drop("value"), expected)
    rows_per_task = Counter(
        task
        for *_, task in collect_rows(totals_df.withColumn("task", spark_partition_id()))
    )
    assert max(rows_per_task.values()) < GROUP_SIZES["hot"] / 4


def test_previous_rows_carry_across_partitions(grouped_rows):
    lagged_df = ordered.with_previous_row(
        grouped_rows, ["group"], ["place"], "before"
    ).select("group", "place", "before.place")
    expected = [
        (group, position, position - 1 if position else None)
        for group, size in GROUP_SIZES.items()
        for position in range(size)
    ]
    assert_rows_equal(lagged_df, expected)


def test_exact_percentiles(grouped_rows, groups):
    percentiles_df = ordered.compute_exact_percentiles(
        grouped_rows,
        ["group"],
        "value",
        {"low": 1, "median": 50, "high": 95, "top": 100},
    )
    expected = [
        (
            group,
            len(values),
            *(
                sorted(values)[ceil(percent * len(values) / 100) - 1]
                for percent in (1, 50, 95, 100)
            ),
        )
        for group, values in groups.items()
    ]
    assert_rows_equal(percentiles_df, expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_skew_join_splits_hot_key_against_aggregated_table(
    spark, capsys, many_tasks, with_settings, how
):
    with_settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
        }
    )
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 'hot', string(id)) AS key", "md5(string(id))"
    )
    joined_df = skew_safe_join(
        skewed_df,
        spark.range(1000).groupBy(col("id").cast("string").alias("key")).count(),
        "key",
        how,
    )
    joined_df.toArrow()
    assert "skew=true" in get_query_plan(joined_df, capsys)


def count_tasks_by_stage(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    result = action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    return result, [
        tracker.getStageInfo(stage_id).numCompletedTasks
        for job in jobs
        for stage_id in job.stageIds
    ]


@pytest.fixture
def tickets(spark, many_tasks, monkeypatch):
    """Return a reader for 6,000 column values, with a target of 200 values counted per task."""
    monkeypatch.setattr(session, "_COUNTED_PER_TASK", 200, raising=False)
    columns = (
        "concat('T', id) AS ticket_id",
        "'open' AS state",
        "DATE '2024-01-01' AS ingest_date",
    )
    return lambda _: spark.range(3000, numPartitions=2).selectExpr(*columns)


def test_rule_learning_parallelism_scales_with_value_count(spark, tickets):
    values_df = quality_rules.extract_column_values(tickets, [TICKETS])
    original_conf = spark.conf.getAll
    rules, task_counts = count_tasks_by_stage(
        spark, lambda: quality_rules.propose_rules(values_df).collect()
    )
    assert sorted(rule.allowed for rule in rules if rule.allowed) == [
        ["A9"],
        ["OPEN"],
        ["a"],
    ]
    assert max(task_counts) >= 30
    assert spark.conf.getAll == original_conf


def test_profiling_parallelism_scales_with_value_count(spark, tickets):
    profile, task_counts = count_tasks_by_stage(
        spark, lambda: profiles.profile_columns(tickets, [TICKETS]).collect()
    )
    actual = [(row.distinct_count, row.top_value, row.top_count) for row in profile]
    assert sorted(actual) == [(1, "open", 3000), (3000, "T0", 1)]
    assert max(task_counts) >= 30


def test_file_listing_does_not_launch_one_task_per_file(spark, archive, with_settings):
    cores = spark.sparkContext.defaultParallelism
    table = archive.table(
        TableSpec(
            "days",
            {"id": "bigint", "day": "date"},
            partitioning=partition_by_day("day"),
        )
    )
    table.append(
        spark.range(3 * cores).selectExpr("id", "date_from_unix_date(int(id)) AS day")
    )
    with_settings({"spark.sql.sources.parallelPartitionDiscovery.threshold": "1"})
    df, task_counts = count_tasks_by_stage(spark, table.read)
    assert task_counts == [cores]
    assert df.count() == 3 * cores


def test_filtered_dataframe_is_broadcast_once_its_size_is_known(spark, capsys):
    large_df = spark.range(20_000_000)
    small_df = large_df.filter(col("id") % 1_000_000 == 0)
    assert "hashpartitioning" in get_query_plan(large_df.join(small_df, "id"), capsys)
    with cached(small_df) as cached_df:
        for sized_df in (cached_df, measured(small_df)):
            assert "hashpartitioning" not in get_query_plan(
                large_df.join(sized_df, "id"), capsys
            )


def test_quality_rules_stay_in_the_jvm_and_use_no_window_functions(
    spark, sample_folder, capsys
):
    plan = get_query_plan(
        queries.get_queries_by_name()["dq_all_checks"](spark, sample_folder), capsys
    )
    assert not re.search(
        "Python|Arrow|Window|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_weekly_summary_pushes_down_date_filter(spark, sample_folder, capsys):
    assert "GreaterThanOrEqual(checked_at" in get_query_plan(
        queries.get_queries_by_name()["dq_summary_weekly"](spark, sample_folder), capsys
    )


def test_audit_sample_applies_limit_before_shuffle(spark, sample_folder, capsys):
    assert "25, Partial" in get_query_plan(
        queries.get_queries_by_name()["audit_sample"](spark, sample_folder), capsys
    )
