"""Failure alerts and reliability metrics for scheduled tasks. Does not send notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.functions.text import non_empty, truncate_text

SNIPPET_CHARACTERS = 500


def failure_alerts(
    attempts: DataFrame, snippet_characters: int = SNIPPET_CHARACTERS
) -> DataFrame:
    """Return an alert record for each attempt that failed with no retries left."""
    snippet = truncate_text(non_empty(F.col("exception")), snippet_characters)
    return attempts.filter(F.col("state") == "failed").select(
        "attempt_id",
        "dag_id",
        "task_id",
        "run_id",
        "execution_date",
        "try_number",
        "log_url",
        snippet.alias("exception_snippet"),
    )


def reliability(attempts: DataFrame) -> DataFrame:
    """Summarize run outcomes per task, including how many runs succeeded on retry.

    A run counts as succeeded if any attempt succeeded. It is `blocked` if an upstream failure
    prevented it from starting; `failure_rate` excludes blocked runs.
    """
    states = ("success", "up_for_retry", "failed", "upstream_failed")
    runs_df = attempts.groupBy("dag_id", "task_id", "run_id").agg(
        *(F.count_if(F.col("state") == state).alias(state) for state in states)
    )
    succeeded, retried, failed, upstream_failed = (F.col(state) > 0 for state in states)
    return (
        runs_df.groupBy("dag_id", "task_id")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(succeeded).alias("succeeded"),
            F.count_if(succeeded & retried).alias("saved_by_retry"),
            F.count_if(~succeeded & failed).alias("failed"),
            F.count_if(~succeeded & ~failed & upstream_failed).alias("blocked"),
            F.sum("up_for_retry").alias("retries"),
        )
        .withColumn(
            "failure_rate", F.try_divide("failed", F.col("succeeded") + F.col("failed"))
        )
    )
