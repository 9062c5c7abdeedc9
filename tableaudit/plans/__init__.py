"""Jobs over stored tables, each ``job(spark, data_dir) -> DataFrame``, and the SQL
statements that state what many of them return."""
