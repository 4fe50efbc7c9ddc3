"""Per-task session distributions across the visit-length and step-length buckets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from shoptrail.functions.buckets import BUCKETS, rounded_ratio
from shoptrail.sources.tasks import Task, create_task_id_df


def bucket_counts(
    sessions: DataFrame, tasks: Sequence[Task], weight: Column | int = 1
) -> DataFrame:
    """Sum session ``weight`` per task, both overall (``total_sessions``) and in one column per bucket."""
    # Zero-weight placeholders with null lengths give tasks without sessions a row of zeros and affect no counts.
    lengths = sessions.select(
        "task_id", "visit_length", "step_length", lit(weight).alias("weight")
    ).unionByName(
        create_task_id_df(sessions.sparkSession, tasks).withColumn("weight", lit(0)),
        allowMissingColumns=True,
    )
    return lengths.groupBy("task_id").agg(
        F.sum("weight").alias("total_sessions"),
        *(
            F.sum(when(bucket.holds(), col("weight")).otherwise(0)).alias(bucket.name)
            for bucket in BUCKETS
        ),
    )


def length_shares(sessions: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Return each task's ``session_count`` and the fraction in each bucket, which is null if it has no sessions."""
    return bucket_counts(sessions, tasks).select(
        "task_id",
        col("total_sessions").alias("session_count"),
        *(
            rounded_ratio(bucket.name, "total_sessions").alias(f"{bucket.name}_ratio")
            for bucket in BUCKETS
        ),
    )


def to_histograms(counts: DataFrame) -> DataFrame:
    """Unpivot :func:`bucket_counts` output to one row per task and bucket, including empty buckets."""
    bins = array(
        *(
            struct(lit(bucket.measure), lit(bucket.label), col(bucket.name).alias("n"))
            for bucket in BUCKETS
        )
    )
    return counts.select(
        "task_id",
        inline(bins).alias("measure", "bucket", "session_count"),
        "total_sessions",
    )


def length_histograms(sessions: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Return one row per task and bucket, with the bucket's session count and the task's total."""
    return to_histograms(bucket_counts(sessions, tasks))
