"""Column expressions shared by batch and streaming jobs."""

from clicktide.functions.clicks import (encode_line, encodable, line_fields, parse_ts,
                                        payload_text, reject_reason)
from clicktide.functions.clock import (day_label, epoch_ms, floor_to, hour_of_day,
                                       minute_label, unix_day)
from clicktide.functions.text import split_tokens, token_count

__all__ = [
    "encode_line", "encodable", "line_fields", "parse_ts", "payload_text", "reject_reason",
    "day_label", "epoch_ms", "floor_to", "hour_of_day", "minute_label", "unix_day",
    "split_tokens", "token_count",
]
