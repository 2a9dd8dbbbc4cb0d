"""Search, graph and scoring operators that take and return DataFrames."""
