"""Ingest broker and journal events into Bronze, and load Bronze into the raw table."""
