"""Column expressions shared by the operators."""

from postpulse.functions.columns import (
    day_label,
    in_day_range,
    is_missing,
    metric_total,
    ntz_literal,
    null_propagating_sum,
    report_day,
)

__all__ = ["day_label", "in_day_range", "is_missing", "metric_total", "ntz_literal", "null_propagating_sum", "report_day"]
