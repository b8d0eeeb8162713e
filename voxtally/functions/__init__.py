"""Column expressions: result visibility, text patterns and clean-up, time zones, metric saturation and decay."""
