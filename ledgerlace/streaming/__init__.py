"""Tables maintained incrementally with Structured Streaming.

No stream sets a watermark: rows can arrive months late and duplicates arbitrarily far apart, yet each
record must count exactly once. Results do not depend on arrival order, batch boundaries or restarts.
"""
