"""Data layer for the service-desk dashboard: charts, filters and precomputed results."""
