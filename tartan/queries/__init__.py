"""Predefined queries over a folder of tables, each a function of (spark, data_dir).

They show how the library's components fit together. Queries that write results take an `output` folder;
if it is omitted, they create one under `spark.checkpoint.dir` and log its path. Where a result can be expressed in
plain SQL, a reference statement in DuckDB's dialect follows the query, and the tests check that the two match.
"""
