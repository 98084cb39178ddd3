"""Reusable column expressions."""

from quarterlake.functions.columns import (guarded_ratio, period_label, quarter_end,
                                           quarter_start, top_k)
from quarterlake.functions.json_values import lenient_number

__all__ = ["guarded_ratio", "period_label", "quarter_end", "quarter_start", "top_k",
           "lenient_number"]
