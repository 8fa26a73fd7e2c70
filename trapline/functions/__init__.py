"""Column expressions shared by the operators (text, network, time)."""

from trapline.functions.network import id_to_ip, ip_to_id, is_canonical_ipv4
from trapline.functions.text import decode_text, fold
from trapline.functions.times import (
    epoch_to_ts,
    ts_seconds,
    utc_day,
    utc_hour,
    utc_weekday,
)

__all__ = [
    "decode_text",
    "epoch_to_ts",
    "fold",
    "id_to_ip",
    "ip_to_id",
    "is_canonical_ipv4",
    "ts_seconds",
    "utc_day",
    "utc_hour",
    "utc_weekday",
]
