"""Structured Streaming jobs that update tables incrementally as readings and workbooks arrive.

Logger data can arrive months late and no reading may be dropped, so no job uses a watermark: state is kept per
station, per day or per reading. Results do not depend on micro-batch boundaries, arrival order or restarts.
"""
