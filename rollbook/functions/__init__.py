"""Column expressions shared by the queries, using only built-in Spark functions."""
