"""Monitor the search service and ingest pipeline using request logs and scraped metrics."""
