"""Structured Streaming jobs that keep stored tables up to date.

They set no watermark, because a watermark drops late data and files can arrive out of order,
especially during a backfill. Instead, each micro-batch is merged into the affected stored rows
and committed atomically with the ids it has seen. Executor state does not grow with data
volume, late rows are never dropped, and replaying a batch is idempotent.
"""
