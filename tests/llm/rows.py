"""Synthetic corpus data and brute-force reference implementations for the tests."""

import random
import re

from pyspark.sql import functions as F

from tillbook.operators.stacking import create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two words",
    "two  WORDS\n",
    "\N{CONVENIENCE STORE} e\N{COMBINING ACUTE ACCENT} École\N{NO-BREAK SPACE}école nul\0byte",
    "x" * 70_000,
]


def documents(spark, texts):
    """Create a (doc_id, text) DataFrame from pairs or plain texts, which get their index as id."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_local_table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df, *names):
    """Add extra columns whose names collide with an operator's intermediate or output columns."""
    return df.withColumns({name: F.lit("extra") for name in [*names, "dotted.name"]})


def split_into_words(text):
    """Split text into words using the same rules as the operators."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def shingles(text, width):
    words = split_into_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def prose(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text, seed, num_replacements):
    """Return `text` with `num_replacements` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def brute_force_edges(texts, width, threshold_pct):
    shingle_sets = [shingles(text, width) for text in texts]
    return {
        (larger_id, smaller_id)
        for larger_id, left in enumerate(shingle_sets)
        for smaller_id, right in enumerate(shingle_sets[:larger_id])
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    }


def brute_force_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels
