"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark by default: historical records and late corrections are normal for this data, and results
must not depend on arrival order or batch boundaries. Jobs that keep every report id in state accept a
`max_disorder`, such as '45 days', which bounds that state for a feed whose lateness is known to stay within it.
"""
