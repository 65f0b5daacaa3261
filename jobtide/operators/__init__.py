"""DataFrame operators: unnest, incremental anti joins, numbering, latest rows, phrases, similarity."""
