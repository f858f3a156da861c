"""Column expressions: CSV fields, flags, wall-clock dates, exact shares, printed forms."""
