"""Structured Streaming jobs that keep stored tables up to date as claims, changes and deliveries arrive.

Claims can arrive more than a year late and still change a result, so no job uses a watermark. Each
table tracks its committed batches, which makes replaying a batch after a failure idempotent.
"""
