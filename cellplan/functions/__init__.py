"""Column-level helpers: rounding, safe arithmetic, geodesy, quantile rules and error messages."""
