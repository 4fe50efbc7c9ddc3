"""Tests that jobs sorting or grouping the full log scale Spark task count, not task size, with the input."""

from pathlib import Path

import pytest

from shoptrail.operators import task_size
from shoptrail.plans.journeys.funnels import page_flow_conversion
from shoptrail.plans.mining.page_paths import page_payment_chance
from shoptrail.plans.models.next_product import predict_next_product
from shoptrail.plans.upkeep.erasure import erase_closed_accounts
from shoptrail.plans.upkeep.quality import action_log_audit, collapse_resent_actions
from shoptrail.plans.upkeep.typed_log import load_action_log
from shoptrail.schemas import LOG
from tests.support.compare import rows
from tests.support.shop import DAY, action, add_file, task, user

FILE_COUNT = 40
JOBS = [
    predict_next_product,
    erase_closed_accounts,
    action_log_audit,
    page_flow_conversion,
    collapse_resent_actions,
    load_action_log,
    page_payment_chance,
]


@pytest.mark.parametrize("job", JOBS)
def test_scan_tasks_respect_input_size_limit(spark, shop, configure, monkeypatch, job):
    source = shop(users=[user(1)], tasks=[task(targetPageFlow=["0,1"])])
    for i in range(FILE_COUNT):
        add_file(
            source,
            LOG,
            [
                action(f"s{i}", day * DAY, page_id=day, click_product_id=day)
                for day in range(4)
            ],
        )
    monkeypatch.setattr(
        task_size,
        "TASK_BYTES",
        Path(source, f"{LOG}.parquet/part-{FILE_COUNT}.parquet").stat().st_size,
    )
    # Without the task size limit, these settings would make Spark read all files in one task.
    configure(
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "1"}
    )

    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", source)
    try:
        assert rows(job(spark, source))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage
        for job_id in tracker.getJobIdsForGroup(source)
        for stage in tracker.getJobInfo(job_id).stageIds
    )
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= FILE_COUNT
    )


def test_limit_task_size_scales_shuffle_partitions_and_restores_config(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(task_size, "PARTITION_ROWS", 10)
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), task_size.limit_task_size(spark.range(500)):
        assert (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "50"
        )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(1 << 20)
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_double_shuffle_partitions_scales_and_restores_session_config(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "30",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
        }
    )
    original_conf = spark.conf.getAll
    with task_size.double_shuffle_partitions(spark.range(1)):
        assert (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "60"
        )
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == str(
            1 << 20
        )
    assert spark.conf.getAll == original_conf
