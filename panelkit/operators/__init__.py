"""Table operators: normalization, scope selection, quality rules, marts,
run-scoped views, panel queries and statistics."""
