"""Small test corpora and pure-Python reference implementations of the operators.

All texts here are synthetic.
"""

import random
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from ledgerhawk.plans.materialize import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row node root group label score size rank count kept lines lost key shard copies cluster "
    "n_tokens text_hash digest first value path start fingerprint term hash target toxic"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  two  words ",
    "Tab\tand\x0bother\x0cblanks\r\nhere",
    "ÄÖÜ straße İstanbul ΟΔΟΣ é ́ no break space 日本語 🙂🙂",
    "it's don't 'll 1234 3.14 a,b. (x) ▁mark▁ ▁ \x00 nul",
    "<s> text<|endoftext|>more <|ENDOFTEXT|> </s> <unk> <0x0A>",
    "x" * 3000 + " " * 100 + "y",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, n_words):
    """Generate a text of ``n_words`` random words, determined by the seed."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, n_replacements, seed):
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"changed{rng.randrange(3)}"
    return " ".join(words)


def make_documents(spark, rows, clashing=False):
    """Build a multi-partition DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": source[0] if source else "web",
            "n_chars": None if text is None else len(text),
            **dict.fromkeys(CONFLICTING_COLUMNS, "extra"),
        }
        for doc_id, text, *source in rows
    ]
    extra_ddl = (
        "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
        if clashing
        else ""
    )
    return create_local_dataframe(spark, records, SCHEMA + extra_ddl).repartition(2)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text, width=5):
    words = split_words((text or "").translate(_LOWER))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[n : n + width]) for n in starts}


def connected_component_labels(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def reference_components(texts, threshold):
    """Label near-duplicate components of ``{doc_id: text}`` by all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: set(map(hash, shingles_of(text))) for doc_id, text in texts.items()
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if min(len(a), len(b)) > 0.99 * threshold * max(len(a), len(b))
        and (n_common := len(a & b))
        and Fraction(n_common, len(a) + len(b) - n_common) >= Fraction(str(threshold))
    ]
    return connected_component_labels(texts, edges)


def reference_line_dedup(rows, min_chars=40, min_documents=5):
    """Return the lines that remain after deduplication for each (doc_id, text) row."""

    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(_LOWER)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    return [
        [
            line
            for line in (text or "").split("\n")
            if doc_id is None or max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        for doc_id, text in rows
    ]


def to_multiset(df, *columns):
    """Collect the given columns into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))
