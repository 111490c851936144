"""Read a byte-level BPE model from the JSON file that the ``tokenizers`` library saves."""

import json
import os
import sys
import unicodedata
from functools import cache
from itertools import count, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

from coldlake.llm.bpe import Vocabulary, pack_pairs


def load_vocabulary(
    filename: str = "byte_bpe_50k.json", folder: str | None = None
) -> Vocabulary:
    """Load a ``tokenizers`` file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Raises ``ValueError`` if its settings would produce different ids than plain byte-level BPE.
    """
    config = json.loads(
        Path(folder or os.environ["TOKENIZER_DIR"], filename).read_bytes()
    )
    if not _is_plain_byte_level(config):
        raise ValueError(f"{filename} is not a plain byte-level BPE tokenizer")
    vocab = config["model"]["vocab"]
    merge_rules = config["model"]["merges"]
    byte_to_char = _bytes_to_unicode()
    merge_pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in merge_rules
    )
    merges = np.array(
        [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs], np.int32
    )
    creation_ranks = np.full(max(vocab.values()) + 1, -1)
    np.maximum.at(creation_ranks, merges[:, 2], np.arange(len(merges)))
    if (creation_ranks[merges[:, :2]].max(axis=1) >= np.arange(len(merges))).any():
        raise ValueError(f"{filename} merges a token before the rank that makes it")

    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
    id_to_bytes = {
        vocab[text]: bytes(map(char_to_byte.get, text))
        for text in vocab.keys() - added_tokens.keys()
    }
    id_to_bytes |= {token_id: text.encode() for text, token_id in added_tokens.items()}
    packed_pairs = pack_pairs(merges[:, 0], merges[:, 1])
    return Vocabulary(
        spellings=pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        ),
        byte_ids=np.array([vocab[char] for char in byte_to_char], np.int32),
        pairs=np.sort(packed_pairs),
        pair_ranks=np.argsort(packed_pairs).astype(np.int32),
        merges=merges,
        added=added_tokens,
        word=_word_pattern(),
    )


@cache
def _word_pattern() -> str:
    """Build the pre-tokenization regex for contractions, letters, numbers, symbols and whitespace.

    ``regex`` may use a newer Unicode version than ``tokenizers``, which treats newly added letters
    as symbols. Each alphanumeric character unknown to Python's ``unicodedata`` is therefore
    checked against ``tokenizers``.
    """
    alphanumeric = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    unassigned_chars = [
        char for char in alphanumeric if unicodedata.category(char) == "Cn"
    ]
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    unknown_chars = [
        char
        for char in unassigned_chars
        if len(pre_tokenizer.pre_tokenize_str(f"!{char}")) == 1
    ]
    unknown_chars.append(chr(sys.maxunicode))
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(unknown_chars), lambda item: ord(item[1]) - item[0]
        )
    ]
    ranges = "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)
    # The outer range rejects most characters without scanning the individual ranges.
    unknown_class = f"[[{unknown_chars[0]}-{unknown_chars[-1]}]&&[{ranges}]]"
    char_classes = rf" ?[\p{{L}}--{unknown_class}]+| ?[\p{{N}}--{unknown_class}]+| ?[[^\s\p{{L}}\p{{N}}]{unknown_class}]+"
    return rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d|{char_classes}|\s+(?!\S)|\s+"


def _bytes_to_unicode() -> list[str]:
    """Map printable non-space bytes to themselves and the rest to code points from U+0100 up."""
    unused_code_points = count(256)
    printable_flags = (
        chr(byte).isprintable() and byte != ord(" ") for byte in range(256)
    )
    return [
        chr(byte if is_printable else next(unused_code_points))
        for byte, is_printable in enumerate(printable_flags)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    boundary_flags = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(map(model.get, unsupported_options))
        and not any(
            token[flag] for token in config["added_tokens"] for flag in boundary_flags
        )
    )
