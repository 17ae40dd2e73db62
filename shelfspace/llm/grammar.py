"""Re-Pair grammar compression of one shard of ids: frequent pairs become nonterminals, again and again.

Symbols below ``base`` are ids; symbol base + i stands for the two symbols of
rule i. The end token is in no pair, so every document starts at a symbol of
its own and can be decoded alone.
"""

from __future__ import annotations

import numpy as np

#: A pair is replaced while it occurs at least this often; each rule costs two numbers and a length.
LEAST_COUNT = 16
#: Passes end when one shortens the shard by less than this share.
LEAST_GAIN = 0.03
_SLOTS = 18


def compress(ids: np.ndarray, base: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, rules, lengths): rule i replaces rules[i], a pair, and expands to lengths[i] ids."""
    symbols = ids.astype(np.uint32)
    rules, lengths = np.zeros((0, 2), np.uint32), np.zeros(0, np.int64)
    while len(symbols) > 1:
        keys = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        slots = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).view(np.int64)
        slots[(symbols[:-1] == end) | (symbols[1:] == end)] = 0
        # One pair for each slot of a hash table; others that share its slot wait for a later pass.
        pairs = np.zeros(1 << _SLOTS, np.uint64)
        pairs[slots] = keys
        own = np.flatnonzero(pairs[slots] == keys)
        counts = np.bincount(slots[own], minlength=1 << _SLOTS)
        counts[0] = 0
        if counts.max() < LEAST_COUNT:
            break
        # The most frequent pairs go first; the others are counted again among the new symbols.
        hit = own[(counts >= max(LEAST_COUNT, counts.max() // 256))[slots[own]]]
        run = np.flatnonzero(np.r_[True, np.diff(hit) > 1])
        nth = np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))
        hit = hit[nth % 2 == 0]  # occurrences that overlap can't both be replaced
        used = np.flatnonzero(np.bincount(slots[hit], minlength=1 << _SLOTS))
        rule = np.zeros(1 << _SLOTS, np.int64)
        rule[used] = np.arange(len(used))
        rule = rule[slots[hit]]
        new = np.stack([pairs[used] >> np.uint64(32), pairs[used] & np.uint64(2**32 - 1)], axis=1).astype(np.uint32)
        symbols[hit] = base + len(rules) + rule
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        symbols = symbols[keep]
        lengths = np.r_[lengths, symbol_lengths(new, lengths, base).sum(axis=1)]
        rules = np.concatenate([rules, new])
        if len(hit) < LEAST_GAIN * len(symbols):
            break
    return symbols, rules, lengths


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while len(at := np.flatnonzero(symbols >= base)):
        pair = rules[symbols[at] - base]
        out = np.insert(symbols, at + 1, pair[:, 1])
        out[at + np.arange(len(at))] = pair[:, 0]
        symbols = out
    return symbols


def symbol_lengths(symbols: np.ndarray, lengths: np.ndarray, base: int) -> np.ndarray:
    """How many ids each symbol expands to, without expanding it."""
    return np.where(symbols < base, 1, np.r_[lengths, 1][np.where(symbols < base, 0, symbols.astype(np.int64) - base)])
