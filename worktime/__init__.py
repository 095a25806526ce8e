"""Attendance and working-time analytics on Spark.

An agent on each workstation samples keyboard and mouse activity about every
five minutes.  This package turns that log into per-user attendance reports:
daily login and logout, late arrivals, average lateness, days of leave, idle
time and average working hours, plus data-quality, calendar, streaming and
incremental variants.  Every step is a lazy DataFrame transformation built from
Spark's native expressions, so it runs distributed with no row-at-a-time
Python.
"""

from worktime.config import Params

__all__ = ["Params"]
