"""Data sources and sinks: input tables, spreadsheets, CSV files and the warehouse."""
