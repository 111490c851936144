"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import Counter
from hashlib import sha256
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

WHITESPACE = " \t\n\x0b\x0c\r"
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def digest(text):
    return sha256(text.encode()).hexdigest()


def lower(text):
    return (text or "").translate(_LOWER)


def split(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def runs(tokens, ngram_size):
    return [
        tuple(tokens[start : start + ngram_size])
        for start in range(len(tokens) - ngram_size + 1)
    ]


def deduplicate_lines(texts, min_docs):
    """Return (n_lines, n_dropped, kept_text) keyed by document ID."""
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_frequencies = Counter(
        key
        for lines in lines_by_doc.values()
        for key in {lower(line.strip(WHITESPACE)) for line in lines}
        if key
    )
    results = {}
    for doc_id, lines in lines_by_doc.items():
        kept_lines = [
            line
            for line in lines
            if doc_frequencies[lower(line.strip(WHITESPACE))] < min_docs
        ]
        results[doc_id] = (
            len(lines),
            len(lines) - len(kept_lines),
            "\n".join(kept_lines),
        )
    return results


def compute_quality_metrics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = split(text)
    lines = (text or "").split("\n")
    ngram_counts = Counter(runs(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(runs(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(bool(split(line)) and line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingles(text, shingle_size):
    words = split(lower(text))
    return set(runs(words, min(shingle_size, len(words)))) if words else set()


def near_duplicates(texts, shingle_size, min_percent):
    """Return (n_shingles, component_id, kept) keyed by document ID, using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= min_percent * (
            len(left) + len(right) - overlap
        )

    component_ids = find_connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    }


def measure_contamination(texts, benchmark_items, ngram_size=10):
    """Return (n_words, n_hit, sorted item IDs) keyed by document ID."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index = {}
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in runs(words, min(ngram_size, len(words))):
                ngram_index.setdefault(ngram, set()).add(str(item_id))
    results = {}
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start, ngram in enumerate(runs(words, length)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram]
        results[doc_id] = len(words), len(hit_positions), sorted(item_ids)
    return results


def match_url_rule(url, rules):
    """Return (host, path, rule, verdict) using the longest matching rule, if any."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower(host)
    matching_rules = [
        (-len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = min(matching_rules, default=(0, None, None))
    return host, path, rule, verdict


def digest_conversation(turns):
    """Return (n_turns, turns_sha256, loss_chars, loss_sha256) for ordered (role, text) pairs."""
    turns = [(role or "", text or "") for role, text in turns]
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), digest(transcript), len(loss_text), digest(loss_text)
