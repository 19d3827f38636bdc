"""Column expressions: text decoding, time arithmetic and statistics, all evaluated in the JVM."""
