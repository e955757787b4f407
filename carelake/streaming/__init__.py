"""Structured Streaming jobs that keep stored tables up to date as files land.

Feed data can arrive arbitrarily late, so no job sets a watermark that would drop rows. The stored
results are independent of batch size, arrival order, duplicate deliveries and restarts.
"""
