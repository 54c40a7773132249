"""Structured Streaming jobs that update the lake incrementally.

Records can arrive weeks after they were crawled and must not be dropped, so no job sets a
watermark. Each job checkpoints to the lake and resumes without losing or duplicating rows.
"""
