"""Domain-independent DataFrame operators that handle skewed keys."""
