"""Column expressions shared by the operators.  All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""
from tickline.functions.money import exact_vwap, weighted_close_units
from tickline.functions.parsing import (
    bar_time,
    day_time,
    json_document,
    member_text,
    number,
    price,
    strictly,
    whole_number,
)

__all__ = [
    "bar_time",
    "day_time",
    "exact_vwap",
    "json_document",
    "member_text",
    "number",
    "price",
    "strictly",
    "weighted_close_units",
    "whole_number",
]
