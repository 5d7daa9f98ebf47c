"""Column expressions: bands, UTC time, percentages and display formats."""
