"""Job and report entry points for an employee dataset; each takes ``(spark, data_dir)``.

Queries never modify the dataset. Output tables are seeded from it and stored in the session's
scratch space. Where a result can be expressed in SQL, an adjacent constant holds the DuckDB
reference query, and the tests compare the two.
"""
