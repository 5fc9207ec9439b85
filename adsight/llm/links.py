"""Turning blocks of matching pairs into few edges."""

from __future__ import annotations

import numpy as np


def group_centres(match: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each left and each right item of a table of matches, the smallest left item that
    matches connect it to; -1 for items without a match.

    An edge from each item to its centre connects all that the matching pairs connect, and
    there are only as many such edges as items. The smallest number spreads along the
    matches until nothing changes.
    """
    none = match.shape[0]
    left = np.where(match.any(axis=1), np.arange(none), none)
    while True:
        right = np.where(match, left[:, None], none).min(axis=0, initial=none)
        spread = np.minimum(left, np.where(match, right, none).min(axis=1, initial=none))
        if (spread == left).all():
            return np.where(left < none, left, -1), np.where(right < none, right, -1)
        left = spread
