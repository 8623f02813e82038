"""One-permutation MinHash document fingerprints as native column expressions (no Python UDFs).

Each shingle is hashed once; the upper bits select a bin, and each bin keeps its minimum hash (Li,
Owen and Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017). Only a
few low-order bits per bin are stored, and ``likeness`` corrects for random collisions (Li and
Koenig, 2010). All computation is per row, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_BITS, _WORD_DIGITS = 32, 8
_DIRECT_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """A MinHash fingerprint scheme. The default uses 128 bytes with a standard error below 0.04."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bins < _WORD_BITS or self.bins & (self.bins - 1):
            raise ValueError(f"bins must be a power of two, and at least {_WORD_BITS}")
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16")
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be at least 1")

    def fingerprint(self, text: Column | str) -> Column:
        """Return a hexadecimal fingerprint that depends only on the full text's shingle set.

        A text shorter than one shingle is treated as a single shingle. Null, empty and blank texts
        therefore share a fingerprint, which is dissimilar to that of any other text.
        """
        words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s"), "")
        minima = _let(
            words,
            lambda bound_words: self._bin_minima(self._shingle_hashes(bound_words)),
        )
        return _let(_let(minima, self._densified), self._packed)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        low_bit_mask = sum(1 << offset for offset in range(0, _WORD_BITS, self.bits))

        def add_mismatched_bins(acc: Column, difference: Column) -> Column:
            folded = difference
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftright(difference, shift))
            return acc + F.bit_count(folded.bitwiseAND(low_bit_mask))

        words = self._unpacked(left), self._unpacked(right)
        differences = F.zip_with(*words, lambda a, b: a.bitwiseXOR(b))
        match_rate = (
            1 - F.aggregate(differences, F.lit(0), add_mismatched_bins) / self.bins
        )
        collision_prob = 2.0**-self.bits
        similarity = (match_rate - collision_prob) / (1 - collision_prob)
        return _let(similarity, lambda value: F.when(value < 0, 0.0).otherwise(value))

    @property
    def _word_numbers(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.bins * self.bits // _WORD_BITS - 1))

    def _shingle_hashes(self, words: Column) -> Column:
        last_start = F.greatest(F.size(words) - (self.shingle_words - 1), F.lit(1))
        starts = F.sequence(F.lit(1), last_start)
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, self.shingle_words))
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null if empty. Bin upper bounds act as sentinels."""
        shift = 65 - self.bins.bit_length()
        low_mask = (1 << shift) - 1
        bin_ids = F.sequence(
            F.lit(-self.bins // 2).cast("long"), F.lit(self.bins // 2 - 1)
        )
        sentinels = F.transform(
            bin_ids, lambda bin_id: F.shiftleft(bin_id, shift) + low_mask
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            def is_first_in_bin(value: Column, index: Column) -> Column:
                return (index == 0) | (
                    value > F.get(sorted_hashes, index - 1).bitwiseOR(low_mask)
                )

            return F.filter(sorted_hashes, is_first_in_bin)

        minima = _let(F.sort_array(F.concat(hashes, sentinels)), take_first_per_bin)
        return F.transform(
            minima, lambda value: F.when(value.bitwiseAND(low_mask) != low_mask, value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its own random probe sequence.

        After a few direct probes, the rest of the sequence comes from ranking the bins by hash.
        This gives the same distribution as unbounded probing, but in bounded time.
        """
        mask = self.bins - 1

        def fill_empty_bins(nonempty_bins: Column) -> Column:
            def fill_bin(value: Column, bin_id: Column) -> Column:
                probes = [F.hash(bin_id, F.lit(-1 - n)) for n in range(_DIRECT_PROBES)]
                ranked = F.transform(
                    nonempty_bins,
                    lambda candidate: F.hash(bin_id, candidate).bitwiseAND(~mask)
                    + candidate,
                )
                source_bins = [
                    probe.bitwiseAND(mask) for probe in [*probes, F.array_min(ranked)]
                ]
                source_hash = F.coalesce(
                    *(F.get(minima, source_bin) for source_bin in source_bins)
                )
                # Rehash to avoid correlated collisions among bins filled from the same source.
                return F.coalesce(value, F.xxhash64(source_hash, bin_id))

            return F.transform(minima, fill_bin)

        bin_ids = F.transform(
            minima, lambda value, index: F.when(value.isNotNull(), index).otherwise(-1)
        )
        return _let(F.array_remove(bin_ids, -1), fill_empty_bins)

    def _packed(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def append_bits(acc: Column, value: Column) -> Column:
            return F.shiftleft(acc, self.bits) + value.bitwiseAND((1 << self.bits) - 1)

        def encode_word(index: Column) -> Column:
            chunk = F.slice(values, index * bins_per_word + 1, bins_per_word)
            word = F.aggregate(chunk, F.lit(0).cast("long"), append_bits)
            return F.lpad(F.hex(word), _WORD_DIGITS, "0")

        return F.array_join(F.transform(self._word_numbers, encode_word), "")

    def _unpacked(self, fingerprint: Column | str) -> Column:
        def decode_words(hex_string: Column) -> Column:
            def decode_word(index: Column) -> Column:
                chunk = F.substring(hex_string, index * _WORD_DIGITS + 1, _WORD_DIGITS)
                return F.conv(chunk, 16, 10).cast("long")

            return F.transform(self._word_numbers, decode_word)

        return _let(fingerprint, decode_words)


def _let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
