"""Parse comma-separated lists and JSON stored in string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, when

ID_PATTERN = "[0-9]{1,18}"


def parse_id_list(text: str) -> Column:
    """Parse comma-separated ids, preserving order and duplicates and skipping invalid tokens."""
    token_pattern = f"(?<![^,]){ID_PATTERN}(?![^,])"
    return expr(
        f"CAST(regexp_extract_all({text}, '{token_pattern}', 0) AS array<bigint>)"
    )


def has_skipped_token(text: str) -> Column:
    """Check if :func:`parse_id_list` would skip a token. True for empty strings, false for null."""
    return expr(
        rf"coalesce({text} NOT RLIKE r'\A{ID_PATTERN}(?:,{ID_PATTERN})*+\z', false)"
    )


def parse_text_list(text: str) -> Column:
    """Split a comma-separated list into non-empty tokens, without trimming whitespace."""
    return expr(f"array_remove(split({text}, ','), '')")


def parse_strict_json(text: str, schema: str) -> Column:
    """Parse exactly one standard JSON value; return null for any other input.

    ``from_json`` stops reading after the first value, so the text is wrapped in an array to detect
    trailing content.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    is_single_value = expr(f"json_array_length(concat('[', {text}, ', 0]')) = 2")
    return when(is_single_value, from_json(text, schema, options))


def extract_product_status(extend_info: str) -> Column:
    """Extract the top-level integer ``product_status``; return null if missing or malformed."""
    return parse_strict_json(extend_info, "product_status int")["product_status"]
