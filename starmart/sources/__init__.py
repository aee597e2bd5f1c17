"""File ingestion, table storage and result exports."""
