"""Column expressions for lenient parsing, text, dates and business metrics."""
