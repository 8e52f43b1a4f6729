"""Column expressions. All use built-in Spark functions rather than UDFs, so they run in the JVM."""
