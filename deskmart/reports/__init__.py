"""Reports on the full ticket extract: demand, backlog, teams, service levels and recurring problems."""
