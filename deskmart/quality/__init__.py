"""Data quality checks, tests and profiling for ticket data. Findings are reported but never fail a run."""
