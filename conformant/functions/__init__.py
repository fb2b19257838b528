"""Column expressions. Every function takes and returns ``Column`` objects and
stays inside Spark's native expression engine (no Python UDFs)."""
