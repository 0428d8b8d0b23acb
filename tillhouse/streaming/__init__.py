"""Structured Streaming jobs that read from Parquet file sources.

Sales and stock counts can arrive arbitrarily late, so no job uses a watermark. Each job stores its
checkpoint in the target lakehouse and can be stopped and restarted at any time.
"""
