"""Predefined plans that run the jobs against a directory of source tables.

Every plan takes `(spark, sf_dir)` and returns a DataFrame, where `sf_dir` is the source directory
described in `gustlake.sources.datasets`. Plans that write data use a new namespace in the shared
directory and never modify a source table. A `.sql` file next to a plan holds the equivalent DuckDB
query, and the tests compare the two results.
"""
