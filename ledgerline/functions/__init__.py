"""Column-level cleaning rules: text, numbers, dates and JSON."""
