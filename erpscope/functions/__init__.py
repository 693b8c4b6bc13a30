"""Column functions shared by the jobs (all built-in Spark expressions)."""
