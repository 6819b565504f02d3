"""Structured Streaming jobs that process files as they arrive.

Rows may arrive out of order and late data is always accepted, so there are no watermarks. Each job checkpoints
its progress and can be restarted at any point without losing or duplicating rows.
"""
