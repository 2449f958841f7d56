"""Column expressions and grouped statistics shared by the operators."""

from qualitymeter.functions.columns import (
    ratio, sum0, is_non_negative, trimmed_lower, utc_day_from_millis, millis_to_timestamp,
)
from qualitymeter.functions.median import lower_median

__all__ = [
    "ratio", "sum0", "is_non_negative", "trimmed_lower", "utc_day_from_millis",
    "millis_to_timestamp", "lower_median",
]
