"""Business logic implemented as transformations from tables and DataFrames to DataFrames."""
