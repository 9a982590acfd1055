"""Table browsing jobs: pagination, extracts, list aggregation and column pruning."""
