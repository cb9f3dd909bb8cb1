"""Client-facing data marts built from staged DataFrames."""
