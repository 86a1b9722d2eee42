"""Jobs: each function takes ``(spark, root)`` - the folder holding the landing
tables as Parquet - and returns the job's result as a DataFrame."""
