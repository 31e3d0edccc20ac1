"""Column expressions: line patterns, path keys, clocks and metric bags."""
