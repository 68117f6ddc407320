"""Structured Streaming jobs that incrementally update the warehouse and its metrics as files arrive.

Each job stores its checkpoint next to its output, so restarting it on the same location resumes it.
With an ``interval`` such as ``"1 minute"`` it runs until stopped; without one it processes the available
data and exits. No job uses a watermark, because corrections must be accepted for sales of any age.
"""
