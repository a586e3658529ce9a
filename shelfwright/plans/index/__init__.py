"""Raw document ingestion, index merges and index data quality checks."""
