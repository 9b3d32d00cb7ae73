"""macropanel: published economic statistics to joinable time-series tables on Spark.

Subpackages:

* ``sources``: reading landed tables, CSV files, HTML pages and workbooks;
  the versioned store for published tables.
* ``functions``: column expressions for periods, labels and numbers.
* ``operators``: reusable DataFrame operators (lookups, reshaping, upserts).
* ``plans``: the jobs, each ``job(spark, data_dir) -> DataFrame``.
* ``streaming``: incremental refresh of stored history from file streams.
"""
