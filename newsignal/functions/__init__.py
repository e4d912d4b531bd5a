"""Column expressions: pure, row-local, JVM-side (no Python UDFs)."""
