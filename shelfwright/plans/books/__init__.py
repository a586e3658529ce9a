"""Book record enrichment and book request processing."""
