"""Column-to-column helpers: rounding, exact sums, dates, bins, masking and repeatable draws."""
