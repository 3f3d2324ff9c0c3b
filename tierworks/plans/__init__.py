"""Jobs that modify a lakehouse: ingestion, publishing, refresh and maintenance. All are safe to retry."""
