"""Structured Streaming versions of the attendance figures.

The log arrives as files in a landing folder, read in arrival order.  Each
micro-batch adds its partial figures to a keyed Parquet table
(:class:`worktime.sources.keyed.KeyedTable`), which brings them together when
it is read.  Rows that arrive days late update their keys like any other row,
because no watermark drops them.
"""
