"""Data quality checks for the raw feeds and the warehouse tables built from them."""
