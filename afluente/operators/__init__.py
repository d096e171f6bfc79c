"""Load pipeline operators. Each is a function that takes DataFrames and returns a DataFrame."""
