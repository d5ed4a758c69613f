"""Column expressions for parsing raw values. All of them run inside the JVM."""
