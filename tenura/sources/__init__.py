"""I/O for input tables, CSV files, the output store and shared scratch space."""
