"""Fitted models.

Spark aggregates the data to sums or to one bounded array per station, month or cell. NumPy only processes those
aggregates: on executors for per-station fits, and on the driver for the few whose size is fixed by the calendar or grid.
"""
