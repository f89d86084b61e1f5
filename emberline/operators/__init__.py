"""Domain-independent DataFrame operators for ordering, pattern matching, ranges and graphs."""
