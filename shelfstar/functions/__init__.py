"""Column expressions built from native Spark functions, with no shuffles or Python UDFs."""
