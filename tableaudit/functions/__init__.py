"""Column expressions (missing values, rounding, roles, value text) and where intermediate
tables and results are kept."""
