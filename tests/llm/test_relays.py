"""Tests for routing packed messages when the number of blocks exceeds the per-task fan-out limit."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from botsieve.llm.blocks import FAN_OUT, MessageRouter, unpack_columns


@pytest.mark.parametrize("size, fan_out", [(FAN_OUT + 1, FAN_OUT), (70, 64), (70, 8)])
def test_relay_load_is_balanced_regardless_of_block_count(size, fan_out):
    router = MessageRouter(size, fan_out)
    relay_loads = Counter()
    for sender in range(size):
        messages = router.send(sender, np.arange(size)).to_pylist()
        assert len(messages) <= fan_out
        relay_loads.update(
            {
                message["receiver"]: unpack_columns(message["packed"], 2).shape[1]
                for message in messages
            }
        )
    assert relay_loads.total() == size * size and max(relay_loads.values()) <= 2 * size
