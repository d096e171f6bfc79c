"""Column expressions for names, URLs and text cells. All run in the JVM except the accent-folding UDFs."""
