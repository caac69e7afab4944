"""Tables updated incrementally from incoming files and change feeds, built on Structured Streaming.

Changes may arrive weeks late and must still be processed, so no stream sets a watermark. State is therefore
kept on disk and limited to what the result needs: one id per change, or one row per key.
"""
