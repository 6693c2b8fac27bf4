"""Column expressions for JSON, time, geography, text and comparisons."""
