"""Column expressions: time keys, labels and arithmetic helpers."""

from gridcase.functions.labels import (clean_label, clean_region, extract_token, normalize_end_use,
                                       normalize_key, null_if_token, object_name, strip_codes)
from gridcase.functions.numeric import convert_and_round, round_half_even, safe_ratio

__all__ = [
    "clean_label", "clean_region", "convert_and_round",
    "extract_token", "normalize_end_use", "normalize_key",
    "null_if_token", "object_name",
    "round_half_even", "safe_ratio", "strip_codes",
]
