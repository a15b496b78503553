"""Column expressions: all native Spark functions, so they stay in generated code."""
