"""Ready-to-run queries and jobs over a folder of tables.

Every function here takes ``(spark, tables_dir)``: it reads the tables it needs from the folder
(``submissions``, ``raw_extract``, ``answer_rows``, ``categories``, ``choice_options``), runs
the operators of :mod:`fieldform.operators` and returns the result as a DataFrame. Jobs that
save outputs write them into a fresh run folder (see :mod:`fieldform.sources.tables`).
"""
