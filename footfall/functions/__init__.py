"""Column expressions for parsing log fields. All of them run natively in the JVM."""
