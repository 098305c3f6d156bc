"""Tables maintained incrementally with Structured Streaming.

Rows can reach the warehouse months late and must still be counted, so watermarks are opt-in.
Each stream resumes from its checkpoint without losing or duplicating rows.
"""
