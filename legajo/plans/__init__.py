"""The jobs.  Each public job takes ``(spark, tables_dir, **params)`` and returns a
DataFrame; the ``build_*`` functions underneath take and return DataFrames only."""
