"""Column expressions used by the operators: cleaning, statistics, text."""
