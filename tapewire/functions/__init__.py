"""Column expressions shared by the operators: time, text, codes and JSON."""

from tapewire.functions.codes import code_of_symbol, exchange_of, padded_code, symbol_of
from tapewire.functions.jsonv import let, strict_json, variant_kind, with_parsed
from tapewire.functions.numbers import plain_double_text
from tapewire.functions.text import csv_field, html_escape, ustrip
from tapewire.functions.timecols import (
    local_day,
    local_datetime_text,
    local_hms,
    parse_local_datetime,
)

__all__ = [
    "code_of_symbol",
    "csv_field",
    "exchange_of",
    "html_escape",
    "local_datetime_text",
    "local_day",
    "local_hms",
    "let",
    "padded_code",
    "parse_local_datetime",
    "plain_double_text",
    "strict_json",
    "symbol_of",
    "ustrip",
    "variant_kind",
    "with_parsed",
]
