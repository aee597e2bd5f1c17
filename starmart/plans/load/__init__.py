"""ETL from source files to the star schema: landing, staging, dimensions and the fact table."""
