"""Expose each extraction stage as a separate table: variables, subjects, cells, slots and wide records."""
