"""Term extraction and counterfactual identity swaps for the toxicity model."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa

from ledgerhawk.llm.tasks.batches import iter_text_slices

# Word prefixes of these lengths are used as stems, so that unseen inflections still match.
STEM_LENGTHS = (4, 5, 6, 7)

_WORD = re.compile(r"[^\W_]+")
_SENTENCE = re.compile(r"[^.!?\n]+")


def extract_terms(words: set[str]) -> set[str]:
    """Return the words, their stems (``stem*``) and stems shared by multiple words (``stem**``)."""
    stem_counts = Counter(
        [word[:n] + "*" for n in STEM_LENGTHS for word in words if len(word) >= n]
    )
    return words.union(
        stem_counts, [stem + "*" for stem, count in stem_counts.items() if count > 1]
    )


def words_of(text: str) -> set[str]:
    """Return the distinct alphanumeric words in the text, lowercased."""
    return set(_WORD.findall(text.lower()))


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate (text, toxic) rows into partial document frequencies: (term, toxic, n)."""
    for batch in iter_text_slices(batches):
        counts_by_label = {False: Counter(), True: Counter()}
        for text, toxic in zip(
            _decode_texts(batch["text"]), batch["toxic"].to_pylist(), strict=True
        ):
            counts_by_label[toxic].update(extract_terms(words_of(text)))
        for toxic, term_counts in counts_by_label.items():
            if term_counts:
                columns = [
                    list(term_counts),
                    pa.repeat(toxic, len(term_counts)),
                    list(term_counts.values()),
                ]
                yield pa.record_batch(columns, ["term", "toxic", "n"])


def encode_examples(
    numbers: Mapping[str, int],
    stand_ins: Mapping[str, Sequence[str]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode (text, toxic) rows as (toxic, gained, lost, weight), with term ids from ``numbers``.

    Each document yields a labelled row with its terms in ``gained``. Each identity swap from
    ``stand_ins`` yields an unlabelled row with the terms added to and removed from the sentence.
    """
    term_ids_type = pa.list_(pa.int32())
    schema = pa.schema(
        {
            "toxic": pa.bool_(),
            "gained": term_ids_type,
            "lost": term_ids_type,
            "weight": pa.int64(),
        }
    )
    find_terms = _build_term_matcher(set(numbers))

    def get_term_ids(words: set[str]) -> frozenset[int]:
        return frozenset(numbers[term] for term in find_terms(words))

    for batch in iter_text_slices(batches):
        row_counts = Counter()
        for text, toxic in zip(
            _decode_texts(batch["text"]), batch["toxic"].to_pylist(), strict=True
        ):
            words = words_of(text)
            row_counts[toxic, get_term_ids(words), frozenset()] += 1
            if not words.isdisjoint(stand_ins):
                for before, after in (
                    map(get_term_ids, swap)
                    for swap in _iter_identity_swaps(text, stand_ins)
                ):
                    row_counts[None, after - before, before - after] += 1
        records = [
            {
                "toxic": toxic,
                "gained": sorted(gained),
                "lost": sorted(lost),
                "weight": weight,
            }
            for (toxic, gained, lost), weight in row_counts.items()
        ]
        yield pa.RecordBatch.from_pylist(records, schema)


def score_texts(weights: Mapping[str, float], bias: float, texts: pa.Array) -> pa.Array:
    """Score each text as ``sigmoid(bias + sum of its term weights)``."""
    scores = []
    find_terms = _build_term_matcher(set(weights))
    for text in _decode_texts(texts):
        matched_terms = find_terms(words_of(text))
        scores.append(
            (1 + math.tanh(math.fsum([bias, *map(weights.get, matched_terms)]) / 2)) / 2
        )
    return pa.array(scores, pa.float64())


def _build_term_matcher(terms: set[str]) -> Callable[[set[str]], set[str]]:
    """Build a matcher for ``terms`` that stems only the words sharing a prefix with a term."""
    prefix_length = min(STEM_LENGTHS)
    prefixes = {term[:prefix_length] for term in terms}
    return lambda words: terms & extract_terms(
        {word for word in words if word[:prefix_length] in prefixes}
    )


def _iter_identity_swaps(
    text: str, stand_ins: Mapping[str, Sequence[str]]
) -> Iterator[tuple[set, set]]:
    """Yield each sentence's (original, swapped) word sets for every possible identity swap."""
    for words in map(words_of, _SENTENCE.findall(text)):
        for identity_term in stand_ins.keys() & words:
            for substitute in stand_ins[identity_term]:
                yield words, words - {identity_term} | {substitute}


def _decode_texts(column: pa.Array) -> Iterator[str]:
    return (text.as_py().decode(errors="replace") for text in column)
