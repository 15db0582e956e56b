"""Statistical models fitted on the clean tables."""
