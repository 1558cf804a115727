"""Schema definitions, readers, job output directories and crash-safe tables."""
