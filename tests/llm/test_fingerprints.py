"""Sketches of very long texts."""

import numpy as np

from cashtrail.llm.fingerprints import likeness, sketches


def test_very_long_unrelated_texts_have_nothing_in_common():
    """Random signs from a large alphabet, so that the texts share no phrase."""
    signs = np.random.default_rng(5).integers(0x4E00, 0x9FFF, (2, 10_000_000), dtype=np.uint32)
    a, b = sketches([x.tobytes().decode("utf-32-le") for x in signs])
    assert likeness(a[None], b[None])[0] == 0
