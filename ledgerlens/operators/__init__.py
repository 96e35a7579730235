"""Reports over the operational tables, each a function from DataFrames to a lazy DataFrame."""
