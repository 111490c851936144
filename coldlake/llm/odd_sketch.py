"""MinHash LSH bands, and odd sketches to verify candidates (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch is a bitmap in which each MinHash value flips one bit. Values shared by two documents
cancel out in the XOR of their sketches, so the Hamming distance estimates how many differ. The
estimate is most precise when few differ, as with near duplicates, and the sketch is one eighth
the size of the MinHash signature.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b

import numpy as np
from xxhash import xxh3_64_intdigest

NUM_HASHES = 256
SKETCH_BITS = 1024
_SHINGLE_BATCH_SIZE = 512

_SEEDS = np.array(
    [xxh3_64_intdigest(b"%d" % i) | 1 for i in range(NUM_HASHES)], np.uint64
)
_MULTIPLIERS = _SEEDS.astype(np.uint32)


@dataclass(frozen=True)
class Sketcher:
    """Computes signatures for matching texts with a Jaccard similarity of at least ``min_percent``.

    Attributes:
        shingle_words: Words per shingle. A shorter text forms a single shingle.
        min_percent: Minimum similarity, in percent, for two texts to be near duplicates.
        miss_rate: False negative rate for a pair exactly at the threshold, applied separately to
            banding and to sketch verification. It falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or not self._band_shapes()
        ):
            raise ValueError(f"no bands can serve {self}")

    @cached_property
    def band_shape(self) -> tuple[int, int]:
        """The number of bands and rows per band, using the longest bands that meet ``miss_rate``."""
        return self._band_shapes()[-1]

    @cached_property
    def max_distance(self) -> int:
        """The maximum Hamming distance between two matching sketches.

        A pair at the threshold exceeds it with probability at most ``miss_rate``. Each MinHash
        value differs with a fixed probability, in which case it flips two random bits of the XOR.
        """
        match_prob = self.min_percent / 100
        set_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

        def apply_bit_flip(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * set_fraction, -1) + np.roll(
                pmf * (1 - set_fraction), 1
            )

        pmf = (set_fraction == 0).astype(float)
        for _ in range(NUM_HASHES):
            pmf = match_prob * pmf + (1 - match_prob) * apply_bit_flip(
                apply_bit_flip(pmf)
            )
        return int(np.flatnonzero(pmf[::-1].cumsum()[::-1] > self.miss_rate)[-1])

    def sign(
        self, text: bytes
    ) -> tuple[int, bytes | None, np.ndarray | None, bytes | None]:
        """Return a text's shingle count, shingle set digest, band keys and odd sketch."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None, None
        minhashes = np.full(NUM_HASHES, 2**32 - 1, np.uint32)
        values = shingles.astype(np.uint32) | 1
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE, None] * _MULTIPLIERS
            np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
        seeded_hashes = _mix64(minhashes + _SEEDS)
        bands, rows = self.band_shape
        band_keys = (
            seeded_hashes[: bands * rows]
            .reshape(bands, rows)
            .sum(axis=1)
            .view(np.int64)
        )
        parities = (
            np.bincount(
                seeded_hashes.view(np.int64) & (SKETCH_BITS - 1), minlength=SKETCH_BITS
            )
            & 1
        )
        digest = blake2b(shingles, digest_size=16).digest()
        return (
            len(shingles),
            digest,
            band_keys,
            np.packbits(parities.astype(bool)).tobytes(),
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.shingle_words, len(words))
        shingles = word_hashes[: len(words) - width + 1]
        for offset in range(1, width):
            shingles = (
                shingles * _SEEDS[0] + word_hashes[offset : offset + len(shingles)]
            )
        shingles = np.sort(_mix64(shingles))
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def _band_shapes(self) -> list[tuple[int, int]]:
        shapes = []
        for rows in range(1, NUM_HASHES + 1):
            collision_prob = (self.min_percent / 100) ** rows
            if (1 - collision_prob) ** (NUM_HASHES // rows) <= self.miss_rate:
                bands = (
                    math.ceil(math.log(self.miss_rate, 1 - collision_prob))
                    if collision_prob < 1
                    else 1
                )
                shapes.append((bands, rows))
        return shapes


def to_bitmaps(sketches: Sequence[bytes]) -> np.ndarray:
    """Convert serialized sketches to a uint64 matrix with one row per sketch."""
    return np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)


def hamming_distances(bitmap: np.ndarray, other_bitmaps: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from one ``to_bitmaps`` row to each row of ``other_bitmaps``."""
    return np.bitwise_count(other_bitmaps ^ bitmap).sum(axis=1)


def estimate_similarity(distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two sketches."""
    parity_bias = np.maximum(1 - 2 * distance / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_HASHES) * np.log(parity_bias), 0)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every input bit affects all output bits."""
    for multiplier in _SEEDS[1:3]:
        values = (values ^ values >> 32) * multiplier
    return values ^ values >> 32
