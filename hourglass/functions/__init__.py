"""Column expressions: text cleaning, number parsing and date parsing."""
