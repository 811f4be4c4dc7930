"""Column expressions shared by the jobs. Uses only built-in Spark functions, with no Python UDFs."""
