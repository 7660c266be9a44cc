"""Column expressions: text cleaning, decoding, prices and statistics, all JVM-side."""
