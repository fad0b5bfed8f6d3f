"""Column expressions (JVM-side built-ins only) used throughout the warehouse."""

from roomledger.functions.scalar import (
    attr_or_star,
    clean_comment,
    differs_any,
    differs_any_null_safe,
    parse_ymd,
    percent_text,
    price_first_run,
    price_full_amount,
    recode,
    whole_word,
)

__all__ = [
    "attr_or_star", "clean_comment", "differs_any", "differs_any_null_safe", "parse_ymd",
    "percent_text", "price_first_run", "price_full_amount", "recode", "whole_word",
]
