"""Small synthetic corpora for the tests."""

import random
from itertools import product

from tests.support import create_df

_WORDS = [
    "".join(syllables)
    for syllables in product(["ka", "lo", "mé", "ru", "sti", "wen", "ö"], repeat=4)
]

# Synthetic edge cases for word splitting, line splitting and character classification.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ÉCOLE école İ K\u212a ß",
    "no\u00a0break\u2003em\u0085next\x1cfile\u2028line",
    "tab\tand\r\nwindows\r\n",
    "nul\x00inside 😀 𝔘 中文。",
    "back\\slash 'quote' \"double\" $1 `tick`",
]


def words(num_words, seed):
    """Generate synthetic words. Different seeds are not expected to share a word sequence."""
    return random.Random(seed).choices(_WORDS, k=num_words)


def generate_sentence(num_words, seed):
    """Generate a synthetic sentence with the given number of words."""
    return " ".join(words(num_words, seed)).capitalize() + "."


def replace_random_words(original_words, num_replacements, seed):
    """Replace randomly chosen words and return the space-joined text."""
    edited_words = list(original_words)
    rng = random.Random(seed)
    for i in rng.sample(range(len(edited_words)), num_replacements):
        edited_words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(edited_words)


def create_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", *enumerate(texts))


def collect_by_id(df, *columns, key="doc_id"):
    """Collect rows into a dict keyed by ID, as scalars for one column and tuples otherwise."""
    rows = df.select(key, *columns).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
