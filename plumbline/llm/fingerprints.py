"""Order MinHash fingerprints (Marçais et al., 2019), sensitive to edits and reordering.

The k-mers of a text are numbered by occurrence, so repeats count. Each fingerprint slot ranks them
with its own hash function, selects the lowest few, and hashes those in text order. Two texts match
in a slot only if they contain those k-mers in the same order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, size, substring

from plumbline.llm.arrays import combine, runs, splitmix64
from plumbline.llm.text import apply_text_udf

SLOT_BYTES = 4
_RANKS_PER_STEP = 1 << 17
# The 64-bit FNV prime, used as the base of a polynomial hash.
_BASE = np.uint64(0x100000001B3)


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints of `slots` tuples, each with `tuple_size` k-mers of `k` code points."""

    k: int = 8
    tuple_size: int = 2
    slots: int = 64
    seed: int = 0

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Compute the binary fingerprint of a whole text. Equal texts have equal fingerprints.

        Null is treated as empty. Texts too short for one tuple are padded with a reserved symbol.
        """
        slot_seeds = np.arange(self.slots) + (self.seed << 32)
        multipliers = splitmix64(slot_seeds).astype(np.uint32)[:, None] | 1

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            signatures = [
                self._signature(text, multipliers) for text in texts.to_pylist()
            ]
            return pa.array(signatures, pa.binary())

        return apply_text_udf(fingerprint_batch, "binary", text)

    def with_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add a `fingerprint` column, replacing any existing column of that name."""
        return docs.withColumn("fingerprint", self.fingerprint())

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching slots, 0 to 1."""

        def slot_matches(start: Column) -> Column:
            return substring(left, start, SLOT_BYTES) == substring(
                right, start, SLOT_BYTES
            )

        starts = sequence(lit(1), lit(self.slots * SLOT_BYTES), lit(SLOT_BYTES))
        return size(F.filter(starts, slot_matches)) / self.slots

    def _signature(self, text: str, multipliers: np.ndarray) -> bytes:
        kmers, positions = self._numbered_kmers(text)
        kmers_u32 = kmers.astype(np.uint32)
        selected = np.empty((self.slots, self.tuple_size), np.intp)
        step = max(_RANKS_PER_STEP // len(kmers), 1)
        for start in range(0, self.slots, step):
            ranks = multipliers[start : start + step] * kmers_u32
            for i in range(self.tuple_size):
                min_indices = selected[start : start + step, i] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), min_indices] = 2**32 - 1
        in_text_order = np.take_along_axis(
            selected, positions[selected].argsort(axis=1), axis=1
        )
        slot_hashes = np.arange(self.slots)
        for kmer_hashes in kmers[in_text_order].T:
            slot_hashes = combine(slot_hashes, kmer_hashes)
        return slot_hashes.astype("<u4").tobytes()

    def _numbered_kmers(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each (k-mer, occurrence number) pair and its position in the text."""
        code_points = np.zeros(max(len(text), self.k + self.tuple_size - 1), np.uint64)
        code_points[: len(text)] = np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
        n_kmers = len(code_points) - self.k + 1
        kmers = code_points[:n_kmers].copy()
        for shift in range(1, self.k):
            kmers *= _BASE
            kmers += code_points[shift : shift + n_kmers]
        # Pack the position into the low 32 bits, so a single sort orders by k-mer, then position.
        positions = np.arange(n_kmers, dtype=np.uint64)
        sorted_keys = np.sort(splitmix64(kmers) << 32 | positions)
        kmers = sorted_keys >> 32 << 32
        offsets = runs(kmers)
        occurrences = positions - np.repeat(positions[offsets[:-1]], np.diff(offsets))
        return splitmix64(kmers | occurrences), sorted_keys.astype(np.uint32)
