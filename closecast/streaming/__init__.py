"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Late data is always accepted, so there is no watermark. State is persisted in the stored tables,
distributed across files rather than held in executor memory. Each micro-batch is one commit, and
replaying a batch after a restart is idempotent.
"""
