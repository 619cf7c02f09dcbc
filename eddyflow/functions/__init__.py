"""Column expressions: strict parsing, text tokenising, scalar helpers, UDFs."""
