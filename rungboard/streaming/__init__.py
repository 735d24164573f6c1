"""Structured Streaming jobs that process Parquet files as they arrive in a folder.

These jobs do not use watermarks, because tournament reports can arrive arbitrarily late.
"""
