"""Statistical models fitted to the star schema's data."""
