"""Table I/O: Parquet stores, CSV directories and shared scratch space."""
