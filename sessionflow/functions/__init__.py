"""Column expressions for timestamps, URLs and memory metrics. All run natively in the JVM."""
