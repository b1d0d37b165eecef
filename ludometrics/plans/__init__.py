"""Named reports and jobs.

Every public function here takes ``(spark, root)``: a session and the folder
holding the raw tables. It reads the tables it needs and returns the result
as a DataFrame (jobs also write their outputs). The ``*_SQL`` constants are
independent DuckDB statements of the same results over the raw tables,
used by the test suite.
"""
