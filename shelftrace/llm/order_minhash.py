"""Order MinHash fingerprints (Marçais et al. 2019), as column expressions of built-in functions.

The k-mers of a text are numbered by occurrence, so repeats count. Each slot of a fingerprint takes the few
k-mers that are least under its hash function, puts them in text order and hashes that tuple. Two texts agree in
a slot only if they share those k-mers in the same order, so the likeness of fingerprints falls with edit
distance, also where passages have only changed places.

The slots' hash functions are rotations of one: slot ``j`` ranks by ``hash - j * range / slots`` modulo the range.
Each is a uniformly random order, and one sort of the k-mers serves them all.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.evaluation import let
from shelftrace.llm.documents import NON_SPACE, select_texts

# A k-mer is one long, which sorts fast: a hash in the upper bits, and its position from 1 in the lower.
_POSITION_BITS = 26
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_HASH_RANGE = 1 << (64 - _POSITION_BITS)


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprints of ``slots`` tuples of ``tuple_size`` k-mers, each of ``kmer_size`` tokens.

    A token is a word, or ``token_chars`` code points of a longer one, so texts without spaces have k-mers too.
    """

    slots: int = 64
    tuple_size: int = 2
    kmer_size: int = 2
    token_chars: int = 12

    def fingerprint(self, text: Column) -> Column:
        """The fingerprint of a whole text, an array of ints.

        Equal texts have equal fingerprints. A text with too few tokens is one k-mer, so all null, empty and blank
        texts have the same one. A tuple repeats k-mers if the text has too few.
        """
        tokens = F.regexp_extract_all(
            F.coalesce(text, F.lit("")),
            F.lit(f"{NON_SPACE}{{1,{self.token_chars}}}"),
            0,
        )
        return let(
            let(let(tokens, self._sorted_kmers), self._ranked), self._tuple_hashes
        )

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``fingerprint`` of every row, without a shuffle."""
        return select_texts(docs).select(
            "doc_id", self.fingerprint(F.col("text")).alias("fingerprint")
        )

    def _sorted_kmers(self, tokens: Column) -> Column:
        def kmer(position: Column) -> Column:
            parts = (
                F.get(tokens, position + (step - 1)) for step in range(self.kmer_size)
            )
            return _kmer_hash(F.xxhash64(*parts)).bitwiseOR(position)

        count = F.greatest(F.size(tokens) - (self.kmer_size - 1), F.lit(1))
        return F.sort_array(F.transform(F.sequence(F.lit(1), count), kmer))

    def _ranked(self, kmers: Column) -> Column:
        """Hash each k-mer anew with the number of equal ones before it, and sort by that hash."""

        def numbered(kmer: Column, at: Column) -> Column:
            is_repeat = F.get(kmers, at - 1) >= _kmer_hash(kmer)
            occurrence = F.when(
                is_repeat, at - count_below(kmers, _kmer_hash(kmer))
            ).otherwise(0)
            return _kmer_hash(F.xxhash64(_kmer_hash(kmer), occurrence)).bitwiseOR(
                _kmer_position(kmer)
            )

        return F.sort_array(F.transform(kmers, numbered))

    def _tuple_hashes(self, ranked: Column) -> Column:
        def tuple_hash(least: Column) -> Column:
            chosen = [
                F.get(ranked, (least + step) % F.size(ranked))
                for step in range(self.tuple_size)
            ]
            placed = [
                F.struct(
                    _kmer_position(kmer).alias("position"),
                    _kmer_hash(kmer).alias("kmer"),
                )
                for kmer in chosen
            ]
            return F.hash(F.sort_array(F.array(*placed))["kmer"])

        zeros = [
            (slot * _HASH_RANGE // self.slots - _HASH_RANGE // 2) << _POSITION_BITS
            for slot in range(self.slots)
        ]
        return F.transform(
            F.transform(F.lit(zeros), lambda zero: count_below(ranked, zero)),
            tuple_hash,
        )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """The share of the slots in which two fingerprints agree, from 0 to 1."""
    agreeing = F.filter(
        F.zip_with(left, right, lambda one, other: one == other), lambda agrees: agrees
    )
    return F.size(agreeing) / F.size(left)


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as text, with eight hex digits per slot."""
    digits = F.transform(
        fingerprint,
        lambda slot: F.lpad(F.hex(slot.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"),
    )
    return F.lower(F.array_join(digits, ""))


def count_below(ordered: Column, value: Column) -> Column:
    """How many elements of a sorted array are less than a value, by binary search."""

    def advance(count: Column, power: Column) -> Column:
        further = count + F.call_function("shiftleft", F.lit(1), power)
        return F.when(F.get(ordered, further - 1) < value, further).otherwise(count)

    top_power = F.log2(F.size(ordered) + 1).cast("int")
    return F.aggregate(F.sequence(top_power, F.lit(0), F.lit(-1)), F.lit(0), advance)


def _kmer_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(~_POSITION_MASK)


def _kmer_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(_POSITION_MASK)
