"""Column expressions and small helpers that do not trigger Spark jobs."""
