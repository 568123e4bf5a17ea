"""Split texts into segments so that identical windows fall in segments with the same anchor.

A window's *core* is its minimizer: the fixed-length substring with the lowest hash, leftmost on a
tie. That hash is the window's *anchor*. A *segment* spans the consecutive windows that share a
core, so every window belongs to exactly one segment. See Schleimer, Wilkerson and Aiken,
"Winnowing", 2003.
"""

import numpy as np

from meritflow.llm.batches import is_run_start, mix64

_WINDOWS_PER_BATCH = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)
_MULTIPLIERS = mix64(np.arange(1, 34, dtype=np.uint64)) | np.uint64(1)


def get_core_length(window: int) -> int:
    """Return the largest power of two that is at most a third of the window (minimum 1).

    This makes chance matches between cores rare while keeping the cores sparse.
    """
    return 1 << max(window // 3, 1).bit_length() - 1


def find_anchored_segments(
    data: np.ndarray, bounds: np.ndarray, window: int
) -> dict[str, np.ndarray]:
    """Find the segments of the texts in ``data``, which must contain at least one window.

    Returns each segment's ``text`` index, ``anchor``, ``start``, ``length`` and the offset of its
    ``core`` within the segment. Periodic text would produce one segment per period, so consecutive
    identical segments are deduplicated, and ``overhang`` counts the extra bytes the repeats cover.
    """
    first_windows, cores, anchors = _find_cores(data, window)
    end_windows = np.append(first_windows[1:], len(data) - window + 1)
    text_ids = np.searchsorted(bounds, cores, "right") - 1
    starts = np.maximum(first_windows, bounds[text_ids])
    ends = np.minimum(end_windows + window - 1, bounds[text_ids + 1])
    is_valid = ends - starts >= window
    text_ids, anchors, cores, starts, ends = (
        a[is_valid] for a in (text_ids, anchors, cores, starts, ends)
    )

    is_new = (
        is_run_start(text_ids) | is_run_start(anchors) | is_run_start(ends - starts)
    )
    raw = data.tobytes()
    for i in np.flatnonzero(~is_new).tolist():
        is_new[i] = raw[starts[i] : ends[i]] != raw[starts[i - 1] : ends[i - 1]]
    return {
        "text": text_ids[is_new],
        "anchor": anchors[is_new].view(np.int64),
        "start": (starts - bounds[text_ids])[is_new],
        "length": (ends - starts)[is_new],
        "core": (cores - starts)[is_new],
        "overhang": ends[np.roll(is_new, -1)] - ends[is_new],
    }


def _find_cores(data: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Return the first window index, start offset and hash of each successive core."""
    core_length = get_core_length(window)
    batch_results = []
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes = _substring_hashes(
            data[offset : offset + _WINDOWS_PER_BATCH + window - 1], core_length
        )
        packed_keys = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_keys = _sliding_minimum(packed_keys, window - core_length + 1)
        run_starts = np.flatnonzero(is_run_start(min_keys))
        cores = (min_keys[run_starts] & _POSITION_MASK).astype(np.int64)
        batch_results.append((offset + run_starts, offset + cores, hashes[cores]))
    first_windows, cores, anchors = map(np.concatenate, zip(*batch_results))
    is_new_core = is_run_start(cores)
    return first_windows[is_new_core], cores[is_new_core], anchors[is_new_core]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by doubling. ``length`` must be a power of two."""
    hashes = data.astype(np.uint64)
    for level in range(length.bit_length() - 1):
        hashes = hashes[: -(1 << level)] * _MULTIPLIERS[level] + hashes[1 << level :]
    return mix64(hashes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
