"""Column expressions: text parsing and statistics helpers that stay inside the JVM."""
