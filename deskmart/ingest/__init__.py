"""Ingestion of ticket exports: from spreadsheet to staged CSV, and from CSV to the raw table."""
