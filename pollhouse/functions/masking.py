"""Redact API keys and their names from free text."""

from __future__ import annotations

MASK = "***"

# Patterns for the key query parameter in a request URL and for a bare API key.
_KEY_PARAMETER = "key=[^&]+"
_API_KEY_PATTERN = "[A-Za-z0-9]{16}"


def mask_secrets(text: str, secrets: str) -> str:
    """Mask key parameters, then each element of ``secrets`` in order, then anything matching the API key pattern."""
    masked_parameters = f"regexp_replace({text}, '{_KEY_PARAMETER}', 'key={MASK}')"
    masked_secrets = f"""aggregate(
        array_compact(coalesce({secrets}, array())), {masked_parameters},
        (_text, _secret) -> replace(_text, _secret, '{MASK}'))"""
    return f"regexp_replace({masked_secrets}, '{_API_KEY_PATTERN}', '{MASK}')"
