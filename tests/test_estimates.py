"""Tests comparing estimates with exact counts on inputs that exceed sketch capacity."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, floor, lit, when

from shoptrail.operators.skew import frequent_values
from shoptrail.plans.estimates import audiences, keywords, session_lengths
from shoptrail.sources.tasks import Task
from tests.support.compare import get_reference_rows, rows


@pytest.fixture(params=["medium_shop", "odd_shop"])
def source(request):
    return request.getfixturevalue(request.param)


def test_task_reach_is_within_tolerance(spark, source, output):
    assert rows(audiences.approx_task_reach(spark, source, output)) == [
        (
            *task_fields,
            pytest.approx(users, rel=0.05),
            pytest.approx(sessions, rel=0.05),
        )
        for *task_fields, users, sessions in get_reference_rows(
            source, "exact_task_reach"
        )
    ]


def test_top_category_overlap_matches_exact_counts(spark, source):
    assert rows(audiences.approx_category_overlap(spark, source)) == get_reference_rows(
        source, "exact_category_overlap"
    )


def test_sketch_estimates_are_within_tolerance_for_large_audiences(spark):
    row_id = col("id")
    log = spark.range(600_000).select(
        when(row_id < 300_000, "2024-03-01").otherwise("2024-03-02").alias("date"),
        (row_id % 400_000).alias("user_id"),
        row_id.cast("string").alias("session_id"),
        floor(row_id / 300_000).alias("click_category_id"),
        when(row_id == 0, "9").alias("order_category_ids"),
        lit(None).cast("string").alias("pay_category_ids"),
    )
    reach = audiences.estimate_task_reach(
        audiences.daily_sketches(log), [Task(1, date(2024, 3, 1), date(2024, 3, 2))]
    )
    assert rows(reach, "approx_users", "approx_sessions") == [
        pytest.approx((400_000, 600_000), rel=0.05)
    ]
    assert rows(audiences.audience_overlap(log)) == [
        pytest.approx(pair, rel=0.05)
        for pair in [(0, 1, 400_000, 200_000), (0, 9, 300_000, 0), (1, 9, 300_000, 0)]
    ]


def test_finds_all_heavy_hitter_keywords(spark, source):
    exact = dict(get_reference_rows(source, "exact_keyword_counts"))
    total = sum(exact.values())
    actual = rows(keywords.approx_heavy_keywords(spark, source))
    assert {keyword for keyword, count in exact.items() if count > 0.002 * total} <= {
        row[0] for row in actual
    }
    for keyword, count, total_searches in actual:
        assert exact[keyword] >= 0.001 * total >= abs(count - exact[keyword])
        assert total_searches == total


def test_finds_heavy_hitter_when_cardinality_far_exceeds_sketch_size(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    row_id = col("id")
    value = (
        when(row_id % 480 == 0, "heavy")
        .when(row_id % 1100 == 1, "light")
        .otherwise(row_id.cast("string"))
    )
    result_df = frequent_values(
        spark.range(0, 960_000, 1, 3).select(value.alias("value")), "value", 0.0015
    )
    assert rows(result_df) == [("heavy", pytest.approx(2000, abs=960), 960_000)]


def test_quantile_rank_error_is_at_most_one(spark, source):
    daily_lengths = get_reference_rows(source, "sorted_daily_lengths")
    estimated = rows(session_lengths.approx_session_quantiles(spark, source))
    assert [row[:3] for row in estimated] == [
        (day, measure, len(lengths)) for day, measure, lengths in daily_lengths
    ]
    for (_, _, count, *quantiles), (_, _, lengths) in zip(
        estimated, daily_lengths, strict=True
    ):
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in {
                length
                for rank, length in enumerate(lengths, 1)
                if abs(rank - probability * count) <= 1
            }


def test_sampled_preview_approximates_full_report(spark, medium_shop):
    exact = [
        bucket
        for bucket in get_reference_rows(medium_shop, "session_length_histograms")
        if bucket[0] == 2
    ]
    preview = rows(session_lengths.approx_report_preview(spark, medium_shop, task_id=2))
    shares = defaultdict(float)
    for (*bucket, sample_size, share), (*exact_bucket, count, total) in zip(
        preview, exact, strict=True
    ):
        assert bucket == exact_bucket
        assert sample_size == pytest.approx(total / 10, abs=1.5 * total**0.5)
        assert share == pytest.approx(count / total, abs=2.5 / sample_size**0.5)
        shares[bucket[1]] += share
    assert shares["step_length"] == pytest.approx(1)
