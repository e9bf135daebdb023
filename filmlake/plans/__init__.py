"""Table builders of the lake: each takes and returns DataFrames."""
