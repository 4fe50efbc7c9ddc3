"""Tests for reading input tables from directories and from the catalog."""

import pytest
from pyspark.sql.functions import lit

from shoptrail.plans.tasks.single import top_categories
from shoptrail.schemas import LOG, TASKS, USERS
from shoptrail.sources.tables import SchemaMismatch, read_log, read_table, stream_table
from shoptrail.streaming.live_sessions import stream_session_rollup
from tests.support.compare import assert_matches_definition, rows
from tests.support.shop import DAY, action, make_input_df


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_missing_and_mistyped_columns_fail_schema_validation(spark, output, read):
    log_df = (
        make_input_df(spark, LOG, [action("a")])
        .drop("page_id")
        .withColumn("user_id", lit("1"))
    )
    log_df.write.parquet(f"{output}/{LOG}.parquet")
    with pytest.raises(
        SchemaMismatch, match="user_id is string, not bigint; page_id is missing"
    ):
        read(spark, output, LOG)


def test_date_partition_column_is_read_as_string(spark, output):
    log_df = make_input_df(spark, LOG, [action("a"), action("b", DAY)])
    log_df.withColumn("extra", lit(1)).write.partitionBy("date").parquet(
        f"{output}/{LOG}.parquet"
    )
    assert rows(read_log(spark, output)) == rows(log_df)


def test_jobs_read_from_catalog_database(spark, small_shop, output):
    spark.sql("CREATE DATABASE shop")
    for table in (LOG, USERS, TASKS):
        read_table(spark, small_shop, table).write.saveAsTable(f"shop.{table}")
    assert_matches_definition(
        top_categories(spark, "catalog:shop", output), small_shop, "top_categories"
    )
    assert_matches_definition(
        stream_session_rollup(spark, "catalog:shop", output),
        small_shop,
        "session_rollup",
    )


def test_schema_validation_applies_to_temp_views(spark):
    make_input_df(spark, LOG, [action("a")]).drop("date").createTempView(LOG)
    try:
        with pytest.raises(SchemaMismatch, match="date is missing"):
            read_log(spark, "catalog:")
    finally:
        spark.catalog.dropTempView(LOG)
