"""Column expressions for parsing dirty text. All of them run natively in the JVM."""
