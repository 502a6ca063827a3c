"""Small, seeded test tables that cover edge cases.

All data is synthetic, including the corrupted JSON and the strings that look
like API keys.
"""

from __future__ import annotations

from random import Random

from tests.odd_data import responses, tables


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    api_responses = responses.api_responses(rng)
    return {
        "api_responses": api_responses,
        "collector_configs": tables.collector_configs(
            rng, sorted({row["endpoint"] for row in api_responses})
        ),
        **{
            name: generate(rng)
            for name, generate in tables.INDEPENDENT_TABLE_GENERATORS.items()
        },
        "keyed_responses": responses.api_responses(rng, responses.KEYED_ENDPOINTS),
    }
