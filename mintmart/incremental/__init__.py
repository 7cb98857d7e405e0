"""Tables that are updated incrementally from new raw rows, without a full refresh."""
