"""Long-running jobs implemented as Structured Streaming queries."""
