"""Column-level helpers: dates, special functions, missing values, quantiles."""
