"""eventide: sensor-stream analytics and streaming ETL on Spark DataFrames.

The library is a set of plain ``DataFrame -> DataFrame`` operators (``eventide.operators``),
readers for raw inputs (``eventide.sources``), column expressions (``eventide.functions``),
ready-made jobs over the input tables (``eventide.plans``) and streaming sinks and drivers
(``eventide.streaming``). Everything runs on the public DataFrame, SQL and Structured
Streaming APIs; Python only runs inside Spark tasks where no built-in expression fits.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
