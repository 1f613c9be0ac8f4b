"""Column expressions for dates, measures, labels and strict string parsing."""
