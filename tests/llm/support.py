"""Helpers for building small corpora and brute-force reference results. All texts are synthetic."""

import random
import re
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierworks.llm.corpus import WORD_PATTERN
from tierworks.operators.frames import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc node size count copies kept lines digest start length score end".split()
)


def table(spark, schema, rows):
    """Create a DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    df = create_local_df(spark, rows, StructType.fromDDL(schema))
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("own")))


def create_documents_df(spark, texts, source=lambda doc_id: "web"):
    """Create a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(
        spark,
        "doc_id bigint, text string, source string",
        [(*row, source(row[0])) for row in rows],
    )


def split_words(text):
    return re.findall(WORD_PATTERN, text or "")


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng.random(), 1)
    return " ".join(words)


def jaccard_components(sets, threshold_pct):
    """Map each key of ``sets`` to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    roots = {key: key for key in sets}
    for left, right in combinations(sets, 2):
        if sets[left] and 100 * len(sets[left] & sets[right]) >= threshold_pct * len(
            sets[left] | sets[right]
        ):
            low, high = sorted([roots[left], roots[right]])
            roots = {key: low if root == high else root for key, root in roots.items()}
    return roots
