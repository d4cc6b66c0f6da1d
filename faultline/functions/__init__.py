"""Column expressions shared by the operators (all built-in Spark functions)."""

from faultline.functions.columns import (
    blank_to_null,
    b_value_from_parts,
    cell_index,
    cell_name,
    floor_div,
    nan_to_null,
    parse_number,
    seconds,
    timestamp_from_us,
    trimmed_type,
    unix_day,
    us,
)
