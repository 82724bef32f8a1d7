"""Entry points for running every job and report on a folder of Parquet tables.

Each public function in these modules takes `(spark, folder)` and returns a DataFrame. Functions
that write use a scratch store, so the input folder is never modified. Where a result can be
expressed in plain SQL, the function is tested against the query in `sql/<function name>.sql`.
"""
