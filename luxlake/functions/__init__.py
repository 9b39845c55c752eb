"""Column functions: lenient parsing of stored text, time formatting, JSON coding."""

from luxlake.functions.parsing import (
    date_plus_hours, format_wallclock, integral_number, numeric_text, parse_flux,
    parse_wallclock, scale_flux, second_of_day,
)

__all__ = [
    "date_plus_hours", "format_wallclock", "integral_number", "numeric_text", "parse_flux",
    "parse_wallclock", "scale_flux", "second_of_day",
    
]
