"""remitscope: cross-border money-transfer quote comparison on Spark.

The package turns captured provider pages and quote snapshots into priced,
comparable quotes and laid-out report tables.  Every public function is a
DataFrame transformation (or a write), so jobs compose with
``DataFrame.transform`` and run unchanged from a laptop to a cluster.

Layout:
    sources/    declared-schema readers and writers of the stored tables
    functions/  column expressions: number, time, text and HTML helpers
    operators/  single-purpose transformations (filters, lookups, windows)
    plans/      composite jobs built from operators
    streaming/  incremental forms of the page and pricing jobs
    jobs.py     one callable per named job, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
