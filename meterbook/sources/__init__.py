"""Typed scans, ingestion, exports and table upkeep."""
