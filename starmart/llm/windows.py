"""Word and window hashes of whole batches of texts, as numpy arrays."""

from __future__ import annotations

import numpy as np

#: bytes of text that are hashed at once
PIECE_BYTES = 1 << 20
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(11).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, count: int) -> np.ndarray:
    held = _powers.get(int(base))
    if held is None or len(held) < count:
        size = max(count, PIECE_BYTES + 4096)
        held = np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base)])
        held = _powers[int(base)] = np.multiply.accumulate(held)
    return held[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _piece_hashes(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    edge = np.diff(np.concatenate([[True], _BLANK[codes], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE[codes] * _power(_BASE, len(codes)), out=sums[1:])
    values = (sums[ends] - sums[starts]) * _power(_INVERSE, len(codes))[starts]
    return mixed(values ^ (ends - starts).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word; a long text is hashed in pieces that end between words."""
    parts, start = [], 0
    while start < len(text):
        end = start + PIECE_BYTES
        while end < len(text) and not _BLANK[text[end]]:
            end += 1
        parts.append(_piece_hashes(text[start:end]))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def batch_word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and how many words each text has."""
    hashes = [word_hashes(text) for text in texts]
    counts = np.fromiter(map(len, hashes), np.int64, len(hashes))
    return np.concatenate([*hashes, np.empty(0, np.uint64)]), counts


def window_hashes(values: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """A hash for each run of ``size`` consecutive values, in order."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    held, width = mixed(values + np.uint64(salt)), 1
    while 2 * width <= size:
        held = mixed(held[:-width] * _BASE + held[width:])
        width *= 2
    if width < size:
        shift = size - width
        held = mixed(held[:-shift] * _BASE + held[shift:])
    return held


def running(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``size`` consecutive values."""
    if len(values) < size:
        return values[:0]
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    shift = size - width
    return pick(values[:-shift], values[shift:]) if shift else values
