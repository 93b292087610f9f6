"""Tables updated incrementally from streams, always matching a full rebuild of the data so far.

No watermark is used: documents can be signed, cancelled or moved long after they are issued, so
late-arriving rows must update their day instead of being dropped.
"""
