"""Column expressions that parse raw strings into numbers, amounts, months, dates and names."""
