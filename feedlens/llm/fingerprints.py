"""Order MinHash (Marçais et al., 2019): locality-sensitive hashing for edit distance.

Standard MinHash treats a text as a set. Order MinHash numbers k-mers by occurrence to capture
repetition, and each hash covers several k-mers in text order to capture reordering.

A fingerprint is a single per-row SQL expression, with no shuffle or Python UDF.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.llm.arrays import bind, count_below, index_range
from feedlens.llm.corpus import WORD_PATTERN, extract_words

# Each k-mer is packed into a long: hash in the high 32 bits, text position in the low 32 bits.
_HALF_BITS = 32
_LOW_MASK = (1 << _HALF_BITS) - 1


def _high_bits(packed: Column) -> Column:
    return packed.bitwiseAND(~_LOW_MASK)


def _low_bits(packed: Column) -> Column:
    return packed.bitwiseAND(_LOW_MASK)


def _swap_halves(packed: Column) -> Column:
    return F.shiftleft(packed, _HALF_BITS).bitwiseOR(
        F.shiftrightunsigned(packed, _HALF_BITS)
    )


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of ``hashes`` values, each over ``tuple_size`` k-mers of ``k`` tokens.

    ``token`` is the tokenization regex. It matches words by default; use ``(?s).`` for characters.
    """

    k: int = 5
    tuple_size: int = 2
    hashes: int = 64
    seed: int = 0
    token: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.hashes) < 1:
            raise ValueError("k, tuple_size and hashes must be positive")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text, of any length, as an integer array.

        One k-mer ends at each token, so texts with fewer than ``k`` tokens produce shorter k-mers.
        Null, empty and blank texts share one fingerprint. The result depends only on the text, so
        identical texts always have identical fingerprints.
        """
        tokens = F.transform(
            extract_words(text, self.token), lambda token: F.xxhash64(token)
        )
        return bind(bind(bind(tokens, self._sorted_kmers), self._ring), self._signature)

    def _sorted_kmers(self, tokens: Column) -> Column:
        def pack_kmer(token: Column, position: Column) -> Column:
            preceding = (
                F.get(tokens, position - offset) for offset in range(1, self.k)
            )
            return _high_bits(F.xxhash64(token, *preceding)).bitwiseOR(position)

        return F.sort_array(F.transform(tokens, pack_kmer))

    def _ring(self, kmers: Column) -> Column:
        """Build the hash ring by rehashing each k-mer with its occurrence index and sorting."""

        def rehash_kmer(kmer: Column, index: Column) -> Column:
            is_repeat = _high_bits(F.get(kmers, index - 1)) == _high_bits(kmer)
            occurrence = F.when(
                is_repeat, index - count_below(kmers, _high_bits(kmer))
            ).otherwise(0)
            rehashed = F.xxhash64(_high_bits(kmer), occurrence, F.lit(self.seed))
            return _high_bits(rehashed).bitwiseOR(_low_bits(kmer))

        return F.sort_array(F.transform(kmers, rehash_kmer))

    def _signature(self, ring: Column) -> Column:
        """Compute the signature. Hash j is the ring distance from anchor j, so one sort suffices."""
        size = F.size(ring)
        spacing = (1 << _HALF_BITS) // self.hashes
        anchors = F.transform(
            index_range(F.lit(self.hashes)),
            lambda j: F.shiftleft(j.cast("long") * spacing, _HALF_BITS),
        )

        def hash_tuple(start: Column) -> Column:
            offsets = index_range(F.least(size, F.lit(self.tuple_size)))
            min_kmers = F.transform(
                offsets, lambda offset: _swap_halves(ring[(start + offset) % size])
            )
            return F.hash(F.transform(F.sort_array(min_kmers), _low_bits))

        return F.transform(
            anchors, lambda anchor: bind(count_below(ring, anchor), hash_tuple)
        )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching hashes in two fingerprints from the same hash family."""
    matches = F.zip_with(first, second, lambda left, right: left == right)
    return F.size(F.array_remove(matches, False)) / F.size(first)


def as_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a string with eight lowercase hex digits per hash."""
    digits = F.transform(
        fingerprint, lambda value: F.lpad(F.hex(_low_bits(value)), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))
