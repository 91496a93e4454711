"""Streaming jobs that update results incrementally, as an alternative to the daily rebuild.

Updates can arrive at any time, so there are no watermarks and late data is never dropped. Each job keeps its
checkpoint and tables under one `store` directory, and converges to the batch result regardless of arrival
order, micro-batch boundaries and restarts.
"""
