"""Column expressions: parsing, cleaning, formatting and statistical aggregates."""
