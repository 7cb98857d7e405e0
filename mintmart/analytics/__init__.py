"""Reports over the marts for product, marketing and operations."""
