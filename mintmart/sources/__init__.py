"""Data sources and storage: input tables, object storage and the warehouse."""
