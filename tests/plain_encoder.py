"""Single-machine, edge-by-edge reference implementation used to verify the distributed encoder."""

from __future__ import annotations

import numpy as np

TRAINABLE_PARAMS = ("weights", "bias", "gamma", "beta")
