"""Column builders used by the operators; all run inside Spark's JVM expressions."""
