"""Column expressions used across the jobs. All are built-in Spark expressions."""
from paperfeed.functions.ids import clean_paper_id, vote_token
from paperfeed.functions.text import thousands, two_decimals
from paperfeed.functions.times import (
    floor_days,
    lenient_time,
    micros_between,
    strict_time,
    whole_second_text,
)

__all__ = [
    "clean_paper_id",
    "floor_days",
    "lenient_time",
    "micros_between",
    "strict_time",
    "thousands",
    "two_decimals",
    "vote_token",
    "whole_second_text",
]
