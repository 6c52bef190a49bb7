"""Column expressions used by the staging, dimension and fact jobs."""

from vaultline.functions.columns import (
    concat_address,
    decode_label,
    fingerprint,
    mask_sha256,
    net_balance,
    padded_code,
    prefixed_code,
    run_date,
    strict_date,
    text_of,
    trim_spaces,
)

__all__ = [
    "concat_address", "decode_label", "fingerprint", "mask_sha256", "net_balance",
    "padded_code", "prefixed_code", "run_date", "strict_date", "text_of", "trim_spaces",
]
