"""Column expressions shared by the jobs: rounding, text, durations, ciphers and JSON."""

from fleetwatch.functions.numeric import (
    half_away,
    half_up_int,
    int_mean,
    micros_between,
    pct_2dp_exact,
)
from fleetwatch.functions.text import age_text, js_trim, left

__all__ = [
    "half_away",
    "half_up_int",
    "int_mean",
    "micros_between",
    "pct_2dp_exact",
    "age_text",
    "js_trim",
    "left",
]
