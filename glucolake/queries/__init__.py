"""Entry points for all jobs and analyses. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the input tables.

Models, documents, merges and quarantined data are written under ``spark.glucolake.output.dir``. If that is
unset, they go to scratch space, which is deleted when the application exits. Working copies of histories
always use scratch space; to persist one, call the job in ``plans`` or ``streaming`` with a location.
The ``*_sql`` modules define equivalent DuckDB queries, and the tests verify that the results match.
"""
