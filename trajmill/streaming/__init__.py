"""Tables updated incrementally by Structured Streaming while a campaign is still running.

Simulations produce late and duplicate data, and no row may be dropped, so these queries use no watermark.
Instead, they keep state small by storing keys without payloads, bitsets, or one entry per block of frames.
"""
