"""Column expressions composed of Spark built-in functions that run in the JVM."""
