"""Column expressions used across the warehouse (all JVM-side, codegen-friendly)."""

from martwise.functions.calendar import calendar_columns, is_weekend, quarter_label, season
from martwise.functions.keys import master_product_key, stream_product_key
from martwise.functions.parsing import digits_to_int, iso_date, zero_one_flag

__all__ = [
    "calendar_columns", "is_weekend", "quarter_label", "season",
    "master_product_key", "stream_product_key",
    "digits_to_int", "iso_date", "zero_one_flag",
    
]
