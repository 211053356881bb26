"""Payment ingestion: loading, cleaning, routing and monitoring."""
