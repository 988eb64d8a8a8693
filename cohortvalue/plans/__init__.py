"""End-to-end batch jobs. Each takes DataFrames, logs its reports and returns a ``JobResult``."""
