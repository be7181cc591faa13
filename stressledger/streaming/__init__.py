"""Tables maintained incrementally by Structured Streaming.

Tickets and result files can arrive weeks late and must still be processed, so no job here uses
a watermark.
"""
