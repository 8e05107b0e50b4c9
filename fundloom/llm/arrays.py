"""NumPy helpers for ragged arrays, hashes and probabilities."""

import numpy as np

# Constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _SPLITMIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _SPLITMIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask


def to_bytes(values: np.ndarray, as_gaps: bool = False) -> bytes:
    """Serialize non-negative integers in the smallest dtype, byte-shuffled to compress well.

    Byte planes are written least significant first. Set ``as_gaps`` to delta-encode mostly ascending
    values; negative deltas wrap around. The last two bytes store that flag and the byte width.
    """
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    encoded = values.astype(f"<u{width}")
    if as_gaps:
        encoded[1:] = np.diff(encoded)
    byte_planes = np.ascontiguousarray(encoded.view(np.uint8).reshape(-1, width).T)
    return byte_planes.tobytes() + bytes([as_gaps, width])


def from_bytes(data: bytes) -> np.ndarray:
    """Deserialize integers written by ``to_bytes``."""
    is_delta_encoded, width = data[-2:]
    byte_planes = np.frombuffer(data, np.uint8)[:-2].reshape(width, -1)
    encoded = np.stack(byte_planes, axis=1).view(f"<u{width}").ravel()
    return encoded.cumsum(dtype=encoded.dtype) if is_delta_encoded else encoded


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
