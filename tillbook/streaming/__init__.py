"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job processes the available files and stops. When restarted with the same output directory, it
resumes from its checkpoint with exactly-once semantics. No job sets a watermark, because rows can
arrive weeks late and must not be dropped.
"""
