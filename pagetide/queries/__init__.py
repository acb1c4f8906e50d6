"""All jobs and reports, exposed as functions of ``(spark, data_dir)``, where ``data_dir`` holds the input tables.

Inputs are never modified: jobs that write use a temporary warehouse and return the results read back from it.
Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
