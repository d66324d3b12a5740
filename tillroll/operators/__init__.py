"""DataFrame operators: dimensions, sales, batches, checks and statistics."""
