"""Generic DataFrame operators: ids, key checks, skew-safe joins, top-k."""
