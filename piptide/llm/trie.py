"""A double-array trie over bytes (Aoe, 1989), with prefix search vectorised across start positions."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np

_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie in which node n has a child for byte b at slot `base[n] + b` if `check` equals n at that slot.

    `value` is -1 for non-terminal nodes. The root is slot 0. The other slots below 256 stay empty, so leaf nodes can
    keep a base of 0.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> Self:
        """Build the trie, placing each node's children at the first base where all their slots are free."""
        base, check, value = {}, {}, {}
        occupied = bytearray(3 * _ALPHABET_SIZE)
        first_free = _ALPHABET_SIZE
        stack = [(0, 0, sorted(entries))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node], keys = entries[keys[0]], keys[1:]
            if not keys:
                continue
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, itemgetter(depth))
            }
            min_byte = keys[0][depth]
            slot = first_free = occupied.find(0, first_free)
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            base[node] = slot - min_byte
            occupied.extend(bytes(max(slot + 3 * _ALPHABET_SIZE - len(occupied), 0)))
            for byte, child_keys in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                stack.append((child, depth + 1, child_keys))

        arrays = [
            np.full(len(occupied), fill_value, np.int32) for fill_value in (0, -1, -1)
        ]
        for array, values_by_slot in zip(arrays, (base, check, value)):
            array[list(values_by_slot)] = list(values_by_slot.values())
        return cls(*arrays)

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the keys that are prefixes of each `data[start:limit]`, shortest first. Slices must be non-empty.

        Each yielded array has three rows: the index into `starts`, the key's end offset, and its value.
        """
        start_indices = np.arange(len(starts))
        positions = starts
        nodes = np.zeros(len(starts), np.int32)
        while len(start_indices):
            children = self.base.take(nodes) + data.take(positions)
            has_child = self.check.take(children) == nodes
            values = self.value.take(children)
            positions = positions + 1
            matched = np.flatnonzero(has_child & (values >= 0))
            yield np.array(
                [start_indices[matched], positions[matched], values[matched]]
            )
            active = np.flatnonzero(has_child & (positions < limits[start_indices]))
            start_indices = start_indices[active]
            positions = positions[active]
            nodes = children[active]
