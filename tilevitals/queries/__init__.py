"""Entry points that run each job on a directory of Parquet tables, with the signature `(spark, data_dir)`.

Queries that write output use a new directory under `spark.checkpoint.dir`. If a query can be expressed in plain
SQL, a reference SQL file with the same name is stored alongside it, and the tests compare the two results.
"""
