"""Jobs: staged inputs, mart builds with their write steps, reports and checks.

Every public job function takes ``(spark, data_dir)`` where ``data_dir``
holds the delivered tables as ``<name>.parquet``.
"""
