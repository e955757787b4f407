"""Small test corpora and plain Python reference implementations of the operators.

All texts are synthetic: words are built from random syllables and mixed with a few stop words.
"""

import random
import re
import string
from collections import Counter
from itertools import combinations, groupby
from operator import eq, itemgetter

import pyarrow as pa

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "tar", "vé", "on", "ish", "ße", "ble", "qui")
STOP_WORDS = ("the", "of", "and", "in", "a", "to")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  WORDS \n",
    "no\xa0break space \x85 \x1c stays\x00inside  \n\n  x",
    "Émile ÉMILE émile 😀 😀😀 日本語\u3000 它's  'll\r\n",
    "x" * 3000,
    "a <|endoftext|> b<|endoftext|>  <|endoftext|>",
    "la " * 50,
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(rng, count):
    """Generate random words, about a third of which are stop words."""
    return [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(count)
    ]


def prose(seed, lines=5):
    """Generate prose-like text with one sentence per line."""
    rng = random.Random(seed)
    sentences = (" ".join(random_words(rng, rng.randint(8, 30))) for _ in range(lines))
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(seed, lines=3):
    """Generate low-quality text: navigation menus, all-caps lines or symbol-heavy lines."""
    rng = random.Random(seed)
    sep, case_fn = [(" | ", str.lower), ("!! ", str.upper), ("$$$ ", str.lower)][
        seed % 3
    ]
    return "\n".join(
        case_fn(sep.join(random_words(rng, 20))) + sep for _ in range(lines)
    )


def numbered_words(prefix, start, stop):
    """Return space-separated words made of a common prefix and a sequential number."""
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def make_periodic_texts():
    """Build texts whose periodic runs nest, overlap, reach either end or just miss a threshold."""
    rng, fibonacci = random.Random(12), ["b", "a"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])

    def make_run(period, length):
        return " ".join(f"w{i % period}" for i in range(length))

    def make_nested(depth):
        if depth == 0:
            return rng.choice(["a ", "b\n", "É\t ", "é "])
        return "".join(
            make_nested(depth - 1) * rng.randint(1, 5) for _ in range(rng.randint(1, 3))
        )

    boundary_cases = [
        (1, 23),
        (1, 24),
        (8, 23),
        (8, 24),
        (9, 26),
        (9, 27),
        (200, 599),
        (200, 650),
    ]
    return [
        *(make_run(*case) for case in boundary_cases),
        *(f"Before {make_run(*case)} after" for case in boundary_cases),
        *("ha " * 12, "ha " * 12, "ha " * 12 + "Ha " + "ha " * 12),
        " ".join(fibonacci[-1]),
        ("x " * 30 + "y ") * 3,
        *(make_nested(3) for _ in range(40)),
    ]


def make_documents_df(spark, texts, ids=None, **extra_columns):
    """Build a documents DataFrame from the texts, with IDs starting at 0 unless ids is given."""
    ids = list(range(len(texts))) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def words_of(text):
    """Split a text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    """Lowercase only the ASCII letters in a text."""
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def sliding_windows(words, width):
    """Return every window of ``width`` consecutive words."""
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def reference_substring_dedup(texts, width=20):
    """Return each text's words, dropping those covered by a repeat of an earlier window."""
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed = set()
        for start, window in enumerate(sliding_windows(words, width)):
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduplicated.append([word for i, word in enumerate(words) if i not in removed])
    return deduplicated


def reference_periodic_runs(words, min_words=24, min_repeats=3):
    """Return the start, length and smallest period of every periodic run, by brute force."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(eq, words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in periods.items()), key=itemgetter(0, 2)
    )


def get_shingles(text):
    """Return the set of five-word shingles, or one shorter shingle for one to four words."""
    words = words_of(ascii_lower(text))
    return set(sliding_windows(words, min(len(words), 5))) if words else set()


def reference_connected_components(num_nodes, edges):
    """Return the lowest node ID in each node's connected component."""
    roots = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def reference_near_duplicate_components(texts):
    """Return each text's near-duplicate component ID by comparing all pairs."""
    shingle_sets = [get_shingles(text) for text in texts]
    edges = (
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if a and 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b))
        if 7 * len(a & b) >= 3 * (len(a) + len(b))
    )
    return reference_connected_components(len(shingle_sets), edges)


def reference_quality_stats(text):
    """Compute the statistics used by the baseline quality rules."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    window_counts = Counter(windows := sliding_windows(words, 5))
    starts = [i for i, window in enumerate(windows) if window_counts[window] > 1]
    repeated = {start + offset for start in starts for offset in range(5)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }
