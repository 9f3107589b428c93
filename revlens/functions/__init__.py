"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from revlens.functions.columns import (
    bucket,
    clean_translation,
    growth,
    installs_label,
    is_valid_translation,
    month_start,
    normalize_topic,
    round_half_even,
    sentiment,
    strip_whitespace,
    thousands_label,
)
