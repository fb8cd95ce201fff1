"""Text corpus preparation for language model training: scoring, deduplicating, mixing and encoding documents."""
