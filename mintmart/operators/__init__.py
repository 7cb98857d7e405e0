"""DataFrame operators that handle data skew caused by hot keys."""
