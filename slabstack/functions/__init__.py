"""Column expressions: text normalisation, parsing and ids, all evaluated inside the JVM."""

from slabstack.functions.ids import variant_id
from slabstack.functions.parse import (
    parse_market_price,
    parse_price,
    parse_slash_date,
    parse_whole_number,
    path_date,
    required_path_date,
)
from slabstack.functions.text import (
    base_card_name,
    extract_card_number,
    extract_grade,
    is_non_card,
    normalize_text,
    sql_like_contains,
)

__all__ = [
    "base_card_name",
    "extract_card_number",
    "extract_grade",
    "is_non_card",
    "normalize_text",
    "parse_market_price",
    "parse_price",
    "parse_slash_date",
    "parse_whole_number",
    "path_date",
    "required_path_date",
    "sql_like_contains",
    "variant_id",
]
