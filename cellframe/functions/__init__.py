"""Column expressions for row keys, key ranges, cell values and timestamps. All run in the JVM, without Python UDFs."""
