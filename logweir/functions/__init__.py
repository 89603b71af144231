"""Column expressions for access-log fields. All of them run inside the JVM."""
