"""Detect credentials in text: high-recall regexes find candidates and a random forest scores them.

The forest is trained with MLlib on labelled findings and then compiled to SQL, so a scan uses only
built-in expressions and no text leaves the JVM.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    xxhash64,
)

from ledgerhawk.errors import ConfigurationError
from ledgerhawk.llm.corpus import CORPUS_TABLES, empty_if_null
from ledgerhawk.location import Location
from ledgerhawk.plans.materialize import evaluate_once, stage
from ledgerhawk.plans.scratch import new_scratch_folder

CONTEXT_CHARS = 40

# Prefixes that are matched but are not part of the value: a URL user name or an assignment.
_URL_PREFIX_PATTERN = r"://[^\s:/@]{1,64}+:"
_ASSIGNMENT_PREFIX_PATTERN = r"""[:=](?!//)[ \t]{0,4}+["']?+"""
_PREFIX_PATTERN = f"^(?:{_URL_PREFIX_PATTERN}|{_ASSIGNMENT_PREFIX_PATTERN})"

# Candidates: private key blocks, passwords in URLs, assigned values, and long unbroken tokens.
_CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\sA-Za-z0-9+/=]*+(?:-----END [A-Z ]{1,40}-----)?",
        _URL_PREFIX_PATTERN + r"[^\s@/]{3,}+(?=@)",
        _ASSIGNMENT_PREFIX_PATTERN + r"""[^\s"',;:=&]{6,}+={0,2}+(?![^\s"',;:&])""",
        r"(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w-]{10,}+){0,4}+(?:={1,2}+(?![\w\"']))?",
    ]
)

# Keywords that make a credential more or less likely, and file path categories.
_SECRET_KEYWORD_PATTERN = "passw|pwd|secret|token|key|credential|auth|bearer|login"
_NON_SECRET_PATTERN = (
    r"sha\d|md5|hash|checksum|digest|commit|revision|uuid|etag|version|[\W_]id\b"
)
_PLACEHOLDER_PATTERN = (
    r"example|sample|dummy|fake|placeholder|changeme|redacted|your|xxxx|\*\*\*|[<{]"
)
_SAMPLE_PATH_PATTERN = r"test|example|sample|fixture|mock|\bdocs?\b|readme"
_CONFIG_PATH_PATTERN = (
    r"\.env|config|settings|secret|credential|\.(?:ya?ml|ini|pem|properties)$"
)
_GENERATED_PATH_PATTERN = r"lock|\.sum$|\.min\.|vendor|node_modules"

_CHAR_RUN_PATTERN = "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"


def find_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """Return (doc_id, path, start, value, before, after) for every potential credential.

    ``start`` is a zero-based code point offset. ``before`` and ``after`` hold the context around
    the value, stopping at adjacent candidates. Null and empty texts yield no candidates. Null
    paths become empty strings, null ids are preserved, and duplicate rows are deduplicated.
    """
    rows = documents.select("doc_id", empty_if_null(path).alias("path"), "text")
    rows = evaluate_once(
        rows, "matches", regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
    )
    rows = rows.filter(size("matches") > 0).withColumn("text_hash", xxhash64("text"))
    rows = evaluate_once(rows, "gaps", split("text", _CANDIDATE_PATTERN))

    doc_keys = ["doc_id", "path", "text_hash"]
    rows = rows.select(
        *doc_keys, "gaps", posexplode("matches").alias("number", "match")
    )
    gap = col("gaps")[col("number")]
    next_gap = col("gaps")[col("number") + 1]
    prefix = regexp_extract("match", _PREFIX_PATTERN, 0)
    candidates = rows.select(
        *doc_keys,
        "number",
        (F.length(gap) + F.length("match")).alias("advance"),
        regexp_replace("match", _PREFIX_PATTERN, "").alias("value"),
        F.right(concat(gap, prefix), lit(CONTEXT_CHARS)).alias("before"),
        F.left(next_gap, lit(CONTEXT_CHARS)).alias("after"),
    ).distinct()
    end = F.sum("advance").over(Window.partitionBy(*doc_keys).orderBy("number"))
    start = (end - F.length("value")).alias("start")
    return candidates.select("doc_id", "path", start, "value", "before", "after")


def candidate_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build feature columns from a candidate's ``value``, ``before``, ``after`` and ``path``."""
    value = empty_if_null("value")
    before, after, path = (
        lower(empty_if_null(name)) for name in ("before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))

    def match_ratio(text: Column, pattern: str) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    features = {
        "length": length,
        "class_transitions": (regexp_count(value, lit(_CHAR_RUN_PATTERN)) - 1) / length,
        "same_transitions": regexp_count(value, lit(r"(.)(?=\1)")) / length,
        "digit_share": match_ratio(value, "[0-9]+"),
        "upper_share": match_ratio(value, "[A-Z]+"),
        "sign_share": match_ratio(value, "[^a-zA-Z0-9]+"),
        "dictionary_coverage": match_ratio(
            lower(value), _build_word_pattern(dictionary)
        ),
        "looks_like_sample": lower(value).rlike(_PLACEHOLDER_PATTERN),
        "is_assigned": before.rlike(r"""[:=]\s*["']?\z"""),
        "secret_word_next": before.rlike(
            rf"(?:{_SECRET_KEYWORD_PATTERN})\w*\W*\z|{_URL_PREFIX_PATTERN}\z"
        ),
        "secret_word_near": concat_ws(" ", before, after).rlike(
            _SECRET_KEYWORD_PATTERN
        ),
        "harmless_word_next": before.rlike(rf"(?:{_NON_SECRET_PATTERN})\w*\W*\z"),
        "sample_path": path.rlike(_SAMPLE_PATH_PATTERN),
        "settings_path": path.rlike(_CONFIG_PATH_PATTERN),
        "generated_path": path.rlike(_GENERATED_PATH_PATTERN),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


@dataclass(frozen=True)
class SecretTrainingConfig:
    """Training settings. At most ``max_examples`` findings are used, sampled by hash."""

    max_examples: int = 20_000
    dictionary_words: int = 2000
    n_trees: int = 24
    max_depth: int = 8
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.max_examples, self.dictionary_words, self.n_trees, self.max_depth)
            < 1
        ):
            raise ConfigurationError("all sizes of a fit must be at least 1")


@dataclass(frozen=True)
class SecretFilter:
    """A secret classifier: common words, and trees compiled to SQL over ``candidate_features``."""

    dictionary: list[str]
    trees: list[str]

    @classmethod
    def fit(
        cls, findings: DataFrame, config: SecretTrainingConfig = SecretTrainingConfig()
    ) -> Self:
        """Train on candidates with a boolean ``is_secret`` label, ignoring null labels.

        Findings are deduplicated. The dictionary is built from the most common context words, so
        the model stores no secret values. With no negative examples the filter flags every
        candidate; with only negative examples it flags none.
        """
        fields = CORPUS_TABLES["findings"]
        labelled = findings.select(*fields).dropna(subset="is_secret").distinct()
        sample = stage(labelled.orderBy(xxhash64(*fields)).limit(config.max_examples))
        n_rows, n_secrets = sample.agg(count("*"), count_if("is_secret")).first()
        if n_secrets in (0, n_rows):
            return cls([], ["1D" if n_secrets == n_rows else "0D"])

        dictionary = _most_common_words(sample, config.dictionary_words)
        features = candidate_features(dictionary)
        training_data = sample.withColumns(
            {**features, "label": col("is_secret").cast("double")}
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        forest = RandomForestClassifier(
            numTrees=config.n_trees, maxDepth=config.max_depth, seed=config.seed
        ).fit(assembler.transform(stage(training_data.select("label", *features))))
        return cls(
            dictionary, _forest_to_sql(findings.sparkSession, forest, list(features))
        )

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Add ``score``, the mean tree prediction, to the output of ``find_candidates``."""
        features = candidate_features(self.dictionary)
        feature_struct = struct(
            *(feature.alias(name) for name, feature in features.items())
        )
        with_features = candidates.select("*", inline(array(feature_struct)))
        tree_scores = array(*map(expr, self.trees))
        total = aggregate(tree_scores, lit(0.0), lambda acc, score: acc + score)
        return with_features.select(
            *candidates.columns, (total / len(self.trees)).alias("score")
        )

    def scan(
        self, documents: DataFrame, path: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Return (doc_id, path, start, length, hint, score) for findings that meet ``threshold``.

        ``hint`` is the first fifth of the value, capped at four characters, so the report does
        not leak the secret. See ``find_candidates`` for null and duplicate handling.
        """
        scored = self.judge(find_candidates(documents, path))
        scored = evaluate_once(scored, "score", col("score"))
        length = F.length("value").cast("long")
        hint = F.left("value", least(length / 5, lit(4)).cast("int"))
        return scored.filter(col("score") >= threshold).select(
            "doc_id",
            "path",
            "start",
            length.alias("length"),
            hint.alias("hint"),
            "score",
        )

    def save(self, file: Location) -> None:
        """Save the filter as a JSON file."""
        file.write_json(asdict(self))

    @classmethod
    def load(cls, file: Location) -> Self:
        """Load a saved filter. Only load trusted files, because the trees are executed as SQL."""
        return cls(**file.require("secret filter").read_json())


def _most_common_words(findings: DataFrame, limit: int) -> list[str]:
    context = lower(concat_ws(" ", "before", "after"))
    words = regexp_extract_all(context, lit(r"(?<![a-z0-9])[a-z]{3,12}(?![a-z0-9])"), 0)
    counts = findings.select(explode(words).alias("word")).groupBy("word").count()
    return [
        row.word for row in counts.orderBy(desc("count"), "word").limit(limit).collect()
    ]


def _build_word_pattern(words: Sequence[str]) -> str:
    """Build a longest-match regex for ``words``, grouped by first letter to limit backtracking."""
    sorted_words = sorted(words, key=lambda word: (word[0], -len(word), word))
    branches = [
        f"{re.escape(first_letter)}(?:{'|'.join(re.escape(word[1:]) for word in group)})"
        for first_letter, group in groupby(sorted_words, lambda word: word[0])
    ]
    return "|".join(branches) or "(?!)"


def _forest_to_sql(
    spark: SparkSession,
    forest: RandomForestClassificationModel,
    feature_names: Sequence[str],
) -> list[str]:
    """Compile each tree to nested SQL ``if`` expressions, using the node table that MLlib saves."""
    model_dir = new_scratch_folder(spark)
    forest.save(str(model_dir))
    rows = spark.read.parquet(str(model_dir / "data")).collect()
    nodes: Mapping[tuple[int, int], Row] = {
        (r.treeID, r.nodeData.id): r.nodeData for r in rows
    }

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.impurityStats[1] / max(sum(node.impurityStats), 1)!r}D"
        name, (threshold,) = (
            feature_names[node.split.featureIndex],
            node.split.leftCategoriesOrThreshold,
        )
        left = node_to_sql(tree_id, node.leftChild)
        right = node_to_sql(tree_id, node.rightChild)
        return f"if(`{name}` <= {threshold!r}D, {left}, {right})"

    return [node_to_sql(tree_id, 0) for tree_id in range(forest.getNumTrees)]
