"""legajo: workforce-compliance data jobs on Spark.

The package turns raw HR reports into monthly compliance manifests for many
clients at once, prepares labour-authority filings (hires, amendments,
terminations) minus what was already filed, and keeps append-only outcome
ledgers.  Every job is a composition of DataFrame and Column functions, so
Catalyst plans the whole pipeline and nothing runs row by row in Python.

Sub-packages:

* ``functions`` - Column -> Column helpers (text, dates, keys, policy rules).
* ``sources``   - table readers, JSON payload scans, header normalisation,
                  ledgers and exports.
* ``operators`` - reusable DataFrame -> DataFrame steps (decoding, catalog
                  fan-out, site aliases, filed-key exclusion, validation).
* ``plans``     - the jobs themselves, each a function of
                  ``(spark, tables_dir, **params)`` returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
