"""Performance reports for brands, stores, campaigns and ad groups."""
