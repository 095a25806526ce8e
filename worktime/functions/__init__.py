"""Column expressions shared by the operators."""

from worktime.functions.columns import (
    active_flag,
    calendar_date,
    half_up,
    hundredths_to_hours,
    is_active,
    parse_sample_time,
    seconds_of_day,
    shift_start_at,
    whole_seconds,
)

__all__ = [
    "active_flag",
    "calendar_date",
    "half_up",
    "hundredths_to_hours",
    "is_active",
    "parse_sample_time",
    "seconds_of_day",
    "shift_start_at",
    "whole_seconds",
]
