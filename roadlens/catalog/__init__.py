"""Resource discovery, download selection and period coverage for open-data catalogs."""
