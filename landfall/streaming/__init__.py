"""Structured Streaming jobs that ingest files from a landing zone.

No job uses a watermark, because records can be filed months late and must still be counted. Each
job checkpoints under the warehouse root and can be stopped and restarted at any point.
"""
