"""Access control and a data catalog for the marts."""
