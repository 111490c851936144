"""Detect license notices using conditional compression.

The words around each cue form a candidate block. A block that contains a template compresses much
better with that template as a raw zstandard dictionary, so templates are ranked by bytes saved.
Compression cannot distinguish "version 2" from "version 3", so shortlisted templates are aligned
with the block word by word, and the diff determines the final match.

Case, punctuation, line breaks and comment markers are ignored.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import cached_property
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.llm.batches import map_values
from coldlake.llm.license_templates import CUES, DECISIVE_WORDS, NEGATIONS, TEMPLATES
from coldlake.llm.text import to_utf8

EXACT = "exact"
REWORDED = "reworded"
ALTERED = "altered"

_FINDINGS_SCHEMA = """findings array<struct<
    license: string, wording: string, start: long, end: long, saved_bytes: int,
    missing: array<string>, added: array<string>
>>"""
# Treat a version number as a single word.
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")


class Finding(NamedTuple):
    license: str
    wording: str
    start: int
    end: int
    saved_bytes: int
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cues: Sequence[str] = CUES,
    min_saving: float = 0.4,
    max_diff_ratio: float = 0.35,
) -> DataFrame:
    """Annotate each row with the license notices found in its ``text``.

    Args:
        templates: (license name, notice text) pairs. Each text must contain a cue.
        cues: Lower-case ASCII word prefixes that locate candidate blocks.
        min_saving: Minimum bytes a template must save on a block to be shortlisted, as a fraction
            of the bytes it saves on its own text.
        max_diff_ratio: Limit on missing words and on added words, each as a fraction of the
            template's word count.

    Added columns, which replace any of the same name:
        findings: In text order, each notice's ``license``, ``start`` and ``end`` in code points,
            ``saved_bytes``, ``missing`` and ``added`` words, and ``wording``: exact, reworded, or
            altered if the diff includes a number, a negation or a license name.
        licenses: Sorted, distinct license names of the findings that are not altered.

    Both are empty for a null or empty text. Texts are never truncated, and rows are scanned
    independently. Ties between equally good matches are broken by most bytes saved, then by
    template order.
    """
    scanner = _Scanner(templates, cues, min_saving, max_diff_ratio)
    confirmed = F.filter("findings", lambda finding: finding["wording"] != ALTERED)
    scanned_df = map_values(
        docs, [to_utf8("text")], lambda text: (scanner.scan(text),), _FINDINGS_SCHEMA
    )
    return scanned_df.withColumn(
        "licenses", F.sort_array(F.array_distinct(confirmed["license"]))
    )


class _Template:
    """A license template and a compressor that uses it as its dictionary."""

    def __init__(self, name: str, text: str):
        self.name = name
        self.words = [word.lower() for word in _WORD_PATTERN.findall(text)]
        # Block radius around a cue, in words. Rounded up so similar-length templates share blocks.
        self.reach = 1 << (3 * len(self.words) // 2).bit_length()
        encoded = _encode_words(self.words)
        self._primed = _build_compressor(encoded)
        self.own_saving = len(_build_compressor().compress(encoded)) - self.size_of(
            encoded
        )

    def size_of(self, block: bytes) -> int:
        return len(self._primed.compress(block))


class _Scanner:
    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        cues: Sequence[str],
        min_saving: float,
        max_diff_ratio: float,
    ):
        self._stated = tuple(templates)
        self._cues = [cue.encode() for cue in cues]
        self._cue = re.compile(
            rf"(?<![^\W_])(?:{'|'.join(map(re.escape, cues))})", re.IGNORECASE
        )
        self._min_saving = min_saving
        self._max_differences = max_diff_ratio
        if names_without_cue := [
            name for name, text in templates if not self._cue.search(text)
        ]:
            raise ValueError(
                f"no cue leads to a wording of {', '.join(names_without_cue)}"
            )

    @cached_property
    def _templates(self) -> list[_Template]:
        """Build the templates lazily on the executor, since compressors cannot be pickled."""
        return [_Template(name, text) for name, text in self._stated]

    @cached_property
    def _plain(self) -> zstandard.ZstdCompressor:
        return _build_compressor()

    def scan(self, raw: bytes) -> list[Finding]:
        if not any(map(raw.lower().__contains__, self._cues)):
            return []
        text = raw.decode(errors="replace")
        raw_words = _WORD_PATTERN.findall(text)
        offsets = [word.start() for word in _WORD_PATTERN.finditer(text)]
        words = [word.lower() for word in raw_words]
        findings = []
        prev_end = 0
        for cue in self._cue.finditer(text):
            cue_index = bisect_left(offsets, cue.start())
            matches = (
                self._fits(words, cue_index, prev_end) if cue_index >= prev_end else ()
            )
            if best := max(matches, key=_score_finding, default=None):
                end = offsets[best.end - 1] + len(raw_words[best.end - 1])
                findings.append(best._replace(start=offsets[best.start], end=end))
                prev_end = best.end
        return findings

    def _fits(
        self, words: list[str], cue_index: int, prev_end: int
    ) -> Iterator[Finding]:
        """Yield a cue's template matches by descending bytes saved, with spans as word indices."""
        block_cache, candidates = {}, []
        for template in self._templates:
            if template.reach not in block_cache:
                block_slice = slice(
                    max(prev_end, cue_index - template.reach),
                    cue_index + template.reach,
                )
                block = _encode_words(words[block_slice])
                block_cache[template.reach] = (
                    block_slice,
                    block,
                    len(self._plain.compress(block)),
                )
            block_slice, block, baseline_size = block_cache[template.reach]
            saved_bytes = baseline_size - template.size_of(block)
            if saved_bytes >= self._min_saving * template.own_saving:
                candidates.append((saved_bytes, template, block_slice))
        for saved_bytes, template, block_slice in sorted(
            candidates, key=lambda candidate: -candidate[0]
        ):
            start, end, missing, added = _diff_against_template(
                template.words, words[block_slice]
            )
            start = start + block_slice.start
            end = end + block_slice.start
            max_diff_words = self._max_differences * len(template.words)
            if (
                start <= cue_index < end
                and max(len(missing), len(added)) <= max_diff_words
            ):
                if start > prev_end and words[start - 1] in NEGATIONS:
                    start, added = start - 1, [words[start - 1], *added]
                wording = _classify_wording(missing + added)
                yield Finding(
                    template.name, wording, start, end, saved_bytes, missing, added
                )


def _diff_against_template(
    template: list[str], block: list[str]
) -> tuple[int, int, list[str], list[str]]:
    """Align a template with a block and return the start, end, missing words and added words.

    Selects the consecutive matching runs with the best score: matched words minus a gap penalty for
    added ones. This keeps an isolated "the" far from a notice from extending the span.
    """
    runs = SequenceMatcher(None, template, block, autojunk=False).get_matching_blocks()[
        :-1
    ]
    best_runs, best_score, current_runs, score = [], 0.0, [], 0.0
    for run in runs:
        score -= (
            (run.b - current_runs[-1].b - current_runs[-1].size) / 2
            if current_runs
            else 0
        )
        current_runs, score = (
            ([*current_runs, run], score + run.size) if score > 0 else ([run], run.size)
        )
        if score > best_score:
            best_runs, best_score = current_runs, score
    if not best_runs:
        return 0, 0, template, []
    start = best_runs[0].b
    end = best_runs[-1].b + best_runs[-1].size
    matched_in_template = {
        run.a + offset for run in best_runs for offset in range(run.size)
    }
    matched_in_block = {
        run.b + offset for run in best_runs for offset in range(run.size)
    }
    missing = [word for i, word in enumerate(template) if i not in matched_in_template]
    added = [block[i] for i in range(start, end) if i not in matched_in_block]
    return start, end, missing, added


def _classify_wording(differences: list[str]) -> str:
    if any(word in DECISIVE_WORDS or word[0].isdigit() for word in differences):
        return ALTERED
    return REWORDED if differences else EXACT


def _score_finding(finding: Finding) -> tuple[int, bool]:
    num_matched = finding.end - finding.start - len(finding.added)
    return (
        num_matched - len(finding.missing) - len(finding.added),
        finding.wording != ALTERED,
    )


def _encode_words(words: list[str]) -> bytes:
    # Pad the input because Zstandard does not search for matches in the last few bytes.
    return f" {' '.join(words)} ".encode() + b"\0\1\2\3\4\5\6\7"


def _build_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    """Build a compressor without entropy coding of literals, whose noise can mask short notices."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, target_length=1, hash_log=14, min_match=4
    )
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)
