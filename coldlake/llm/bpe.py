"""Byte-level BPE encoding and decoding, with token ids that match the ``tokenizers`` library.

Merges are vectorized across words. Each task processes its partition in blocks of a few megabytes,
concatenates the block's distinct words, and indexes every adjacent token pair by merge rank.
Ranks present in the block are applied in ascending order, each at all of its positions at once,
updating only the position lists of newly created pairs. No shuffle is required.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.llm.batches import map_blocks
from coldlake.llm.text import to_utf8

# Splitting at the start of a whitespace run is safe because no word spans that boundary.
_SAFE_SPLIT_PATTERN = regex.compile(r"(?<=\S)\s")
_CHUNK_CHARS = 250_000

_EMPTY_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model. Its size is bounded by its file, so it is serialized with the tasks.

    Attributes:
        spellings: The bytes of each token, indexed by id.
        byte_ids: The token id of each single byte.
        pairs, pair_ranks: The mergeable pairs as sorted packed integers, and their merge ranks.
        merges: The left, right and merged token ids for each rank.
        added: Added tokens mapped to their ids. Each is always encoded as a single token.
        word: The pre-tokenization regex that splits text into words before merging.
    """

    spellings: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merges: np.ndarray
    added: dict[str, int]
    word: str

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a block of UTF-8 texts as lists of token ids."""
        word_to_id = defaultdict(
            count(len(self.added)).__next__, zip(self.added, count())
        )
        find_words = regex.compile(self.word).findall
        pretokenized = (
            chain.from_iterable(self._words(find_words, text))
            for text in texts.to_pylist()
        )
        word_ids = [
            np.fromiter(map(word_to_id.__getitem__, words), np.int32)
            for words in pretokenized
        ]
        word_tokens = _PairIndex(
            self, [word.encode() for word in word_to_id][len(self.added) :]
        ).merge()
        added_tokens = pa.array(
            [[token_id] for token_id in self.added.values()], word_tokens.type
        )
        tokens = pa.concat_arrays([added_tokens, word_tokens]).take(
            np.concatenate(word_ids)
        )
        text_offsets = np.cumsum([0, *map(len, word_ids)])
        return pa.ListArray.from_arrays(
            tokens.offsets.take(text_offsets), tokens.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode a block of token id lists into texts."""
        flat_ids = ids.flatten().fill_null(_EMPTY_TOKEN).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings))
        )
        ends = pc.list_value_length(ids).fill_null(0).to_numpy().cumsum()
        token_bytes = self.spellings.take(valid_ids).fill_null(b"")
        joined = pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, ends), token_bytes), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _words(self, find_words: Callable, text: bytes) -> Iterator[list[str]]:
        """Pre-tokenize a text into words and added tokens, yielded in chunks to limit memory."""
        segments = [text.decode(errors="replace")]
        if added_tokens := sorted(
            filter(segments[0].__contains__, self.added), key=len, reverse=True
        ):
            segments = regex.split(
                f"({'|'.join(map(regex.escape, added_tokens))})", segments[0]
            )
        for segment in segments:
            if segment in self.added:
                yield [segment]
                continue
            start = 0
            while boundary := _SAFE_SPLIT_PATTERN.search(segment, start + _CHUNK_CHARS):
                yield find_words(segment, start, boundary.start())
                start = boundary.start()
            yield find_words(segment, start)


def encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` for each row's ``text``, with no truncation, padding or BOS/EOS tokens.

    Null or empty text yields no tokens, and text of any length is encoded in full. Added tokens in
    the text map to their own ids. Rows are encoded independently, including duplicates. An
    existing ``token_ids`` column is replaced.
    """
    output_ddl = "token_ids array<int>"
    return map_blocks(
        df, [to_utf8("text")], lambda texts: [vocabulary.encode(texts)], output_ddl
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded_text`` for each row's ``token_ids``, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. An existing ``decoded_text`` column is replaced.
    """
    ids = F.col("token_ids").try_cast("array<int>")
    return map_blocks(
        df, [ids], lambda block: [vocabulary.decode(block)], "decoded_text string"
    )


def round_trip(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)]

    return map_blocks(
        df,
        [to_utf8("text")],
        encode_and_decode,
        "token_ids array<int>, decoded_text string",
    )


class _PairIndex:
    """A doubly linked list of all words' tokens, with mergeable pair positions indexed by rank.

    Words are separated by an empty slot. A merge writes the new token to the left slot and clears
    the right one. Stale positions are filtered out lazily when their rank is processed.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[bytes]):
        self._vocabulary = vocabulary
        word_offsets = np.cumsum([0, *map(len, words)])
        byte_tokens = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        self._tokens = np.insert(byte_tokens, word_offsets, _EMPTY_TOKEN)
        self._gaps = word_offsets + np.arange(len(word_offsets))
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._note_pairs_at(positions[:-1])

    def merge(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each word."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        is_token = self._tokens != _EMPTY_TOKEN
        offsets = is_token.cumsum(dtype=np.int32)[self._gaps]
        return pa.ListArray.from_arrays(offsets, self._tokens[is_token])

    def _apply(self, rank: int) -> None:
        tokens, next_pos = self._tokens, self._after
        left, right, merged = self._vocabulary.merges[rank].tolist()
        positions = np.concatenate(self._occurrences.pop(rank))
        positions = positions[
            (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = next_pos[positions]
        tokens[positions], tokens[right_positions] = merged, _EMPTY_TOKEN
        next_pos[positions] = next_pos[right_positions]
        self._before[next_pos[positions]] = positions
        self._note_pairs_at(np.concatenate([self._before[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical tokens, starting from the left."""
        positions = positions[np.diff(positions, prepend=-1) > 0]
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._after[positions[:-1]] == positions[1:]
        )
        run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return positions[(indices - run_start) % 2 == 0]

    def _note_pairs_at(self, positions: np.ndarray) -> None:
        vocab_pairs = self._vocabulary.pairs
        pairs = pack_pairs(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        pair_indices = vocab_pairs[:-1].searchsorted(pairs)
        is_mergeable = vocab_pairs[pair_indices] == pairs
        ranks = self._vocabulary.pair_ranks[pair_indices[is_mergeable]]
        if not len(ranks):
            return
        order = ranks.argsort()
        ranks = ranks[order]
        positions = positions[is_mergeable][order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._occurrences:
                self._occurrences[rank] = []
                heapq.heappush(self._active, rank)
            self._occurrences[rank].append(positions[start:end])


def pack_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each token pair into an int64, which is negative if either token is ``_EMPTY_TOKEN``."""
    return left.astype(np.int64) << 32 | right
