"""Structured Streaming entry points.

Each call processes all input that has arrived since the last call with the same ``out_dir``, then returns
the output table. If ``spark.specloom.streamInterval`` is set, it keeps running at that trigger interval instead.
No watermarks are used, because late records must be processed regardless of their delay.
"""
