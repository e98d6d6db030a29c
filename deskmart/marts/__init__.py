"""The data model: a staging view over the raw table, and the three marts built from it."""
