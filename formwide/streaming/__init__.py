"""Structured Streaming jobs that incrementally update stored tables from incoming responses.

Offline devices upload weeks late and can resend rows at any time, so no watermark is safe. Jobs that count or
append responses deduplicate them by joining against a stored bitmap of previously seen ids.
Each micro-batch is then aggregated and merged into a stored table by key, and its batch id is committed in the
same transaction. A restart skips committed batches and reprocesses uncommitted ones, and the result is independent
of row order and batch boundaries.

Every ``maintain_*`` function takes streams with the study table schemas and a dedicated folder, and returns the
running query. With ``trigger=None`` the query stops after processing all available data. Jobs that also take a
study use its forms and form definition as of job start.
"""
