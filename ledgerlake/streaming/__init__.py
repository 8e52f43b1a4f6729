"""Structured Streaming jobs.

State bounded by the calendar or a retention period is kept in Spark's state store. State that
grows with payment volume is kept in date-partitioned tables instead, so late rows are not dropped
by a watermark and executors do not hold the full history. Every step is idempotent on replay.
"""
