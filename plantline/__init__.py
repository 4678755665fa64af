"""plantline: battery-plant production and telemetry warehouse on Spark.

Source tables (orders, batches, the batch status event log, inspections,
defects, downtime and sensor points) become a star schema of dimensions
and facts, and the facts feed OEE, defect Pareto, schedule adherence, a
per-batch feature matrix and per-series forecasts.

Layout:
    sources    declared schemas, table readers, the warehouse store, exports
    functions  Column expressions (calendar keys, shifts, classifications)
    operators  reusable DataFrame operators (event fold, interval joins,
               merges, lookups, sensor windowing, ranking)
    plans      dimension and fact builds, analytics, data-quality checks,
               forecasting
    streaming  Structured Streaming versions of the periodic loads
    jobs       entry points taking (spark, source_dir)
"""

__version__ = "0.1.0"
