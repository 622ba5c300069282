"""Structured Streaming jobs built from the same operators as the batch jobs.

No job sets a watermark, so late and out-of-order rows are always processed.
"""
