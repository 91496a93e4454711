"""Source definitions (archives, standalone files, HTTP endpoints) and their ingestion into the data lake."""
