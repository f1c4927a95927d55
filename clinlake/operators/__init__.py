"""DataFrame operators: deduplication, ranking, quality checks, profiling and history."""
