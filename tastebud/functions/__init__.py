"""Column expressions shared by the jobs."""

from tastebud.functions.json_fields import (
    ESCAPED_NEWLINE,
    json_bool,
    json_integer,
    json_number,
    json_string,
    json_string_array,
    json_type,
    parse_json_object,
    strip_escaped_newlines,
    decimal_text_to_double,
)
from tastebud.functions.text import (
    FOOD_TERMS,
    city_key,
    is_food,
    normalize_text,
    one_decimal,
)
