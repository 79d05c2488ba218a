"""Column expressions: cleansing, date and age parsing, and small numeric helpers."""
