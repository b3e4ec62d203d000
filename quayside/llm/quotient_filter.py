"""A counting quotient filter, based on Pandey et al., "A General-Purpose Counting Filter" (2017).

A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored.
Remainders with the same quotient form a sorted run at or after that slot. Three bit vectors mark which
quotients have a run, where runs end, and which slots hold counter digits instead of a remainder.
A sequential scan therefore recovers all fingerprints in sorted order with their counts, so filters
of any size can be merged losslessly.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from quayside.llm.words import lengths_to_offsets, ranges, lengths_to_run_ids

MAX_LOAD_FACTOR = 0.9

_HEADER_FORMAT = "<BBQ"


@dataclass(frozen=True)
class QuotientFilter:
    fingerprint_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    is_digit: np.ndarray
    slots: np.ndarray

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> QuotientFilter:
        """Build a filter sized to fit ``fingerprints``, which must be sorted and distinct."""
        target_slots = int(
            (len(counts) + np.count_nonzero(counts > 1)) / MAX_LOAD_FACTOR
        )
        remainder_bits = max(1, fingerprint_bits - target_slots.bit_length())
        mask = (1 << remainder_bits) - 1
        quotients = fingerprints >> remainder_bits

        # A fingerprint with count 1 takes one slot. Otherwise it is followed by the digits of count - 1.
        extra_counts = counts - 1
        n_digits = sum(
            (extra_counts >> shift > 0).astype(np.int64)
            for shift in range(0, 63, remainder_bits)
        )
        packed_offsets = lengths_to_offsets(1 + n_digits)[:-1]
        starts = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)
        ends = starts + n_digits

        n_slots = max(
            1 << (fingerprint_bits - remainder_bits), int(ends.max(initial=0)) + 1
        )
        occupied, run_ends, is_digit = np.zeros((3, n_slots), bool)
        slots = np.zeros(n_slots, np.int64)
        occupied[quotients] = True
        run_ends[ends[np.diff(quotients, append=-1) != 0]] = True
        slots[starts] = fingerprints & mask
        digit_indices = ranges(starts + 1, n_digits)
        entry_ids = lengths_to_run_ids(n_digits)
        is_digit[digit_indices] = True
        slots[digit_indices] = (
            extra_counts[entry_ids]
            >> (digit_indices - starts[entry_ids] - 1) * remainder_bits
        ) & mask
        return cls(
            fingerprint_bits, remainder_bits, occupied, run_ends, is_digit, slots
        )

    @classmethod
    def merge(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Merge filters into one, summing the counts for each fingerprint."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters), strict=True)
        )
        # The stable sort detects and merges the presorted run from each filter.
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        group_starts = np.flatnonzero(np.diff(fingerprints, prepend=-1))
        return cls.build(
            fingerprints[group_starts],
            np.add.reduceat(counts[order], group_starts),
            filters[0].fingerprint_bits,
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted fingerprints and their counts. The n-th occupied quotient maps to the n-th run."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends)
        starts = np.maximum(quotients, np.concatenate([[0], ends + 1])[:-1])
        used_slots = ranges(starts, ends + 1 - starts)
        values = self.slots[used_slots]
        is_digit = self.is_digit[used_slots]
        remainder_indices = np.flatnonzero(~is_digit)
        digit_indices = np.flatnonzero(is_digit)
        entry_ids = np.searchsorted(remainder_indices, digit_indices) - 1
        counts = np.ones(len(remainder_indices), np.int64)
        np.add.at(
            counts,
            entry_ids,
            values[digit_indices]
            << (digit_indices - remainder_indices[entry_ids] - 1) * self.remainder_bits,
        )
        return (
            np.repeat(quotients, ends + 1 - starts)[remainder_indices]
            << self.remainder_bits
            | values[remainder_indices],
            counts,
        )

    def to_bytes(self) -> bytes:
        slot_bytes = (
            self.slots.astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : (self.remainder_bits + 7) // 8]
        )
        flags = np.packbits([self.occupied, self.run_ends, self.is_digit])
        header = struct.pack(
            _HEADER_FORMAT, self.fingerprint_bits, self.remainder_bits, len(self.slots)
        )
        return header + slot_bytes.tobytes() + flags.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        fingerprint_bits, remainder_bits, n_slots = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        slot_width = (remainder_bits + 7) // 8
        slot_bytes, flags = np.split(
            np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT)),
            [n_slots * slot_width],
        )
        slots = np.zeros((n_slots, 8), np.uint8)
        slots[:, :slot_width] = slot_bytes.reshape(n_slots, slot_width)
        bit_vectors = (
            np.unpackbits(flags, count=3 * n_slots).astype(bool).reshape(3, n_slots)
        )
        return cls(
            fingerprint_bits, remainder_bits, *bit_vectors, slots.view("<i8").ravel()
        )
