"""Static binary fuse filters: who is surely not in a fixed set of 64-bit keys.

Each key has three slots in neighbouring segments of one byte array, and the
three bytes combine to the key's fingerprint. A key of the set is always
found; another key is taken for one about once in 256 times. A filter needs
some nine bits for each key.
"""

from __future__ import annotations

import math

import numpy as np

HEADER = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("windows", "<u4")])


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Spread 64-bit keys evenly; another seed gives another spread."""
    h = keys + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _slots(mixed: np.ndarray, segment: int, windows: int) -> np.ndarray:
    """Three slots for each key, as rows: one in each of three neighbouring segments."""
    first = ((mixed >> np.uint64(32)) * np.uint64(segment * windows)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((mixed >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (mixed & mask)
    return np.stack([first, second, third]).astype(np.int64)


def _fingerprints(mixed: np.ndarray) -> np.ndarray:
    return (mixed ^ (mixed >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter over unsigned 64-bit keys; repeated keys count once."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    if not n:
        return b""
    segment = 1 << max(2, math.floor(math.log(n) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    windows = max(1, math.ceil(room / segment) - 2)
    for seed in range(1, 1000):
        mixed = _mix(keys, seed * 0x9E3779B97F4A7C15 & (2**64 - 1))
        slots = _slots(mixed, segment, windows)
        size = segment * (windows + 2)
        count = np.bincount(slots.ravel(), minlength=size)
        owners = np.zeros(size, np.int64)  # sum of the keys that still use a slot: its only key, if it has one
        for row in slots:
            np.add.at(owners, row, np.arange(n))
        layers = []
        alone = np.flatnonzero(count == 1)
        while len(alone):
            own, at = np.unique(owners[alone], return_index=True)  # a key may stand alone in two slots
            layers.append((own, alone[at]))
            for row in slots[:, own]:
                np.subtract.at(count, row, 1)
                np.subtract.at(owners, row, own)
            touched = np.unique(slots[:, own])
            alone = touched[count[touched] == 1]
        if sum(len(own) for own, _ in layers) == n:
            break
        if seed % 10 == 0:
            windows += max(1, windows // 10)  # a few keys may need more room
    else:
        raise RuntimeError("no filter found for these keys")
    table, prints = np.zeros(size, np.uint8), _fingerprints(mixed)
    for own, slot in reversed(layers):  # the slot itself still holds 0, so all three may be combined
        a, b, c = slots[:, own]
        table[slot] = prints[own] ^ table[a] ^ table[b] ^ table[c]
    header = np.array([(seed * 0x9E3779B97F4A7C15 & (2**64 - 1), segment, windows)], HEADER)
    return header.tobytes() + table.tobytes()


def contains(filter_: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter's set; false is certain."""
    if not filter_:
        return np.zeros(len(keys), bool)
    seed, segment, windows = np.frombuffer(filter_, HEADER, 1)[0].tolist()
    table = np.frombuffer(filter_, np.uint8, offset=HEADER.itemsize)
    mixed = _mix(keys.astype(np.uint64), seed)
    a, b, c = _slots(mixed, segment, windows)
    return table[a] ^ table[b] ^ table[c] == _fingerprints(mixed)
