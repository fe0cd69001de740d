"""Column functions shared by the cleaning, staging and analysis jobs."""

from cadenza.functions.scalar import (
    genre_list,
    key_description,
    key_or_default,
    ms_to_seconds,
    na_to_null,
    name_key,
    parse_release_date,
    release_year,
    safe_int,
    strict_integer,
)

__all__ = [
    "genre_list",
    "key_description",
    "key_or_default",
    "ms_to_seconds",
    "na_to_null",
    "name_key",
    "parse_release_date",
    "release_year",
    "safe_int",
    "strict_integer",
]
