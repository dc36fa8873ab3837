"""Exactly-once ingestion of documents into the raw table, with auditing and reconciliation."""
