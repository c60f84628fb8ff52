"""Analytics built on the data models. Inputs are model DataFrames, read from a mart or computed on the fly."""
