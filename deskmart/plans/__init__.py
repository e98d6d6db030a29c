"""Pipelines that run jobs in a fixed order and can be started or restarted by any scheduler."""
