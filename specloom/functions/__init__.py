"""Column expressions composed from Spark built-in functions so that they run in the JVM."""
