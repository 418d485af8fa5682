"""Short fingerprints of texts, from which the Jaccard similarity of their word shingles can be estimated.

Each shingle is hashed once, and the top bits of the hash choose its bin (Li, Owen and Zhang, "One Permutation
Hashing", 2012). An empty bin borrows from another (Shrivastava, "Optimal Densification for Fast and Accurate Minwise
Hashing", 2017). Only a few low bits of each bin are stored (Li and König, "b-Bit Minwise Hashing", 2010).

A fingerprint is one expression of built-in functions over its own row, so nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from climaloom.llm.columns import let, sanitize_text
from climaloom.llm.words import WORD_PATTERN

# Hashes are even numbers of this many bits, which leaves the odd ones free to mark the ends of bins.
_HASH_BITS = 62
_DIRECT_PROBES = 16


@dataclass(frozen=True)
class Fingerprinter:
    """Fingerprints of `n_bins` times `bits` bits. Only those made with the same settings can be compared."""

    n_bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.n_bins.bit_count() != 1
            or self.n_bins * self.bits < 64
        ):
            raise ValueError(
                "n_bins and bits must be powers of two, bits at most 16, and their product at least 64"
            )

    def with_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add the `fingerprint` of each `text`."""
        return docs.withColumn("fingerprint", self.fingerprint("text"))

    def fingerprint(self, text: Column | str) -> Column:
        """The fingerprint as an array of 64-bit integers.

        Case and punctuation don't matter. A text of fewer words has one shingle of them all, and a text without words
        has itself, null being empty. So every text has a fingerprint, and equal texts have equal ones.
        """
        hashes = let(sanitize_text(text), self._shingle_hashes)
        return let(let(self._bin_minima(hashes), self._densified), self._packed)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """The estimated similarity of two fingerprints' texts, from 0 to 1, less what their bits share by chance."""
        lowest_bits = sum(1 << place for place in range(0, 64, self.bits))

        def n_differing(one: Column, other: Column) -> Column:
            differences = one.bitwiseXOR(other)
            for step in range(self.bits.bit_length() - 1):
                differences = differences.bitwiseOR(
                    shiftrightunsigned(differences, 1 << step)
                )
            return bit_count(
                differences.bitwiseAND(lowest_bits if self.bits > 1 else -1)
            )

        differing = aggregate(
            zip_with(left, right, n_differing), lit(0), lambda total, n: total + n
        )
        estimate = 1 - differing / (self.n_bins * (1 - 2.0**-self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)

    def _shingle_hashes(self, text: Column) -> Column:
        def shingles(words: Column) -> Column:
            starts = sequence(
                lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
            )
            hashes = transform(
                starts, lambda start: _hash(F.slice(words, start, self.shingle_words))
            )
            return when(size(words) > 0, hashes).otherwise(array(_hash(text)))

        return let(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0), shingles)

    def _bin_minima(self, hashes: Column) -> Column:
        """The least hash of each bin, or null. Sorted among the bins' end marks, it is what follows the last mark."""
        width = (1 << _HASH_BITS) // self.n_bins
        end_marks = sequence(lit(width - 1), lit((1 << _HASH_BITS) - 1), lit(width))

        def firsts(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda _, place: (place == 0) | _is_marker(get(ordered, place - 1)),
            )

        minima = let(sort_array(concat(hashes, end_marks)), firsts)
        return transform(minima, lambda least: when(~_is_marker(least), least))

    def _densified(self, bins: Column) -> Column:
        """Each empty bin probes the bins in a random order of its own, the same for all texts, and takes the first hit.

        An expression can't loop until it hits. So after some direct probes the order goes on through all bins, ranked
        by a hash, where the first hit is the filled bin of the least rank. Only texts that fill few bins get that far.
        """

        def fill(filled: Column) -> Column:
            def value(own: Column, place: Column) -> Column:
                probes = (
                    F.hash(place, lit(step)).bitwiseAND(self.n_bins - 1)
                    for step in range(_DIRECT_PROBES)
                )
                ranks = transform(
                    filled,
                    lambda other: xxhash64(place, other).bitwiseAND(-self.n_bins)
                    + other,
                )
                last_resort = array_min(ranks).bitwiseAND(self.n_bins - 1).cast("int")
                return coalesce(
                    own, *(get(bins, probe) for probe in (*probes, last_resort))
                )

            return transform(bins, value)

        places = sequence(lit(0), lit(self.n_bins - 1))
        return let(F.filter(places, lambda place: get(bins, place).isNotNull()), fill)

    def _packed(self, bins: Column) -> Column:
        """Values are hashed with their bin's number first, or all copies of one would agree by chance together."""
        per_word = 64 // self.bits

        def append(word: Column, place: Column) -> Column:
            low_bits = xxhash64(get(bins, place), place).bitwiseAND(
                (1 << self.bits) - 1
            )
            return shiftleft(word, self.bits).bitwiseOR(low_bits)

        def word(first: Column) -> Column:
            return aggregate(
                sequence(first, first + per_word - 1), lit(0).cast("bigint"), append
            )

        return transform(sequence(lit(0), lit(self.n_bins - 1), lit(per_word)), word)


def to_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def _hash(value: Column) -> Column:
    return xxhash64(value).bitwiseAND((1 << _HASH_BITS) - 2)


def _is_marker(value: Column) -> Column:
    return value.bitwiseAND(1) == 1
