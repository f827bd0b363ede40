"""Column expressions and the Python values that parameterise them."""
