"""Arrival record versioning: deduplication, change history and incremental merges."""
