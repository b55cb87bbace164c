"""Column expressions shared by the operators: JSON frame fields, number and
time conversions, and time rounding.  All are built-in Spark SQL expressions,
so they stay inside whole-stage code generation."""

from tidemark.functions.frames import frame_fields, literal_number
from tidemark.functions.numbers import to_integer, to_measure, failed_measure, failed_integer
from tidemark.functions.times import (
    epoch_ntz, parse_event_time, round_time, round_to_second, seconds_since_epoch,
)

__all__ = [
    "frame_fields", "literal_number",
    "to_integer", "to_measure", "failed_measure", "failed_integer",
    "epoch_ntz", "parse_event_time", "round_time", "round_to_second", "seconds_since_epoch",
]
