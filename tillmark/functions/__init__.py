"""Column expressions: row-by-row logic that stays inside the JVM."""
