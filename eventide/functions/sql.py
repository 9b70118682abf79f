"""SQL functions registered in the session, for jobs written as SQL text."""

from __future__ import annotations

from pyspark.sql import SparkSession

LOCAL_ZONE = "Asia/Shanghai"


def register_sql_functions(spark: SparkSession, zone: str = LOCAL_ZONE) -> None:
    """Register ``epoch_to_local(millis STRING) -> STRING``.

    It turns epoch milliseconds written as text into wall-clock time in ``zone``, cut to whole
    seconds, as ``yyyy-MM-dd HH:mm:ss``. It is a SQL function (no Python at run time).
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION epoch_to_local(millis STRING) RETURNS STRING "
        f"RETURN date_format(from_utc_timestamp(timestamp_millis(CAST(millis AS BIGINT)), '{zone}'), "
        "'yyyy-MM-dd HH:mm:ss')"
    )
