"""Cross-document line deduplication using an LSM-style index of sorted line hash runs.

A run is a Parquet table of (line_hash, n_documents, keeper), bucketed and sorted by hash.
Each new batch is sorted the same way and sort-merge anti-joined with every run to drop entries
that cannot change the result; the rest become a level 0 run. When a level reaches ``fanout``
runs, they are compacted into one run at the next level. A batch therefore joins against few
runs without shuffling them, and each hash is rewritten only once per level.
"""

import uuid
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from ledgerhawk.errors import ConfigurationError
from ledgerhawk.functions.numbers import zero_if_null, total
from ledgerhawk.llm.corpus import (
    WHITESPACE,
    WORD_PATTERN,
    wrap_in_struct,
    drop_null_doc_ids,
    empty_if_null,
)
from ledgerhawk.location import Location
from ledgerhawk.plans.materialize import evaluate_once, stage
from ledgerhawk.plans.parallelism import fixed_task_count
from ledgerhawk.plans.scratch import new_scratch_folder

# Each dropped line takes at most 64 bytes, so this caps the broadcast table at 32 MB.
MAX_BROADCAST_LINES = 500_000

_RUN_COLUMNS = "line_hash binary, n_documents bigint, keeper bigint"


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for treating a line as a duplicate.

    A line's key is its text with whitespace trimmed and ASCII letters lowercased. A key of at
    least ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept
    only in the document with the largest id (the ``keeper``).
    """

    min_chars: int = 40
    min_documents: int = 5


def hash_lines(documents: DataFrame, rules: LineDedupConfig) -> DataFrame:
    """Return (doc_id, text_hash, line_no, 128-bit line_hash) for lines that meet ``min_chars``."""
    lines = drop_null_doc_ids(documents).select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    numbered_lines = posexplode(_split_lines("text")).alias("line_no", "line")
    lines = lines.select("doc_id", "text_hash", numbered_lines)
    lines = evaluate_once(lines, "key", btrim("line", lit(WHITESPACE)))
    line_hash = unhex(md5(_ascii_lower(col("key")))).alias("line_hash")
    eligible_lines = lines.filter(length("key") >= rules.min_chars)
    return eligible_lines.select("doc_id", "text_hash", "line_no", line_hash)


class LineIndex:
    """A single-writer index of line hashes, stored as sorted runs in a directory.

    The latest ``runs-<n>.json`` manifest lists the active runs. It is written only after they are
    complete, so a failed job leaves the index unchanged. Unlisted runs can be expired.
    """

    def __init__(
        self,
        folder: Location,
        rules: LineDedupConfig = LineDedupConfig(),
        fanout: int = 3,
    ):
        if fanout < 2:
            raise ConfigurationError("fanout must be at least 2")
        self.folder = folder
        self.rules = rules
        self.fanout = fanout
        manifest_names = folder.child_names("runs-*.json")
        manifest = (folder / manifest_names[-1]).read_json() if manifest_names else {}
        if manifest.get("rules", asdict(rules)) != asdict(rules):
            raise ConfigurationError(
                f"the line index in {folder} was built with {manifest['rules']}"
            )
        self.n_buckets: int = manifest.get("n_buckets", fixed_task_count(folder.spark))
        self.runs: list[dict] = manifest.get("runs", [])

    def add(self, batch_name: str, lines: DataFrame) -> None:
        """Index a batch of ``hash_lines`` output. No-op if ``batch_name`` was already added."""
        if any(batch_name in run["batches"] for run in self.runs):
            return
        runs, level = [
            *self.runs,
            self._write_run(self.unsettled(lines), 0, [batch_name]),
        ], 0
        while (
            len(level_runs := [run for run in runs if run["level"] == level])
            >= self.fanout
        ):
            level += 1
            batches = [name for run in level_runs for name in run["batches"]]
            compacted_run = self._write_run(self._compacted(level_runs), level, batches)
            runs = [*(run for run in runs if run not in level_runs), compacted_run]
        n_batches = sum(len(run["batches"]) for run in runs)
        (self.folder / f"runs-{n_batches:09d}.json").write_json(
            {"rules": asdict(self.rules), "n_buckets": self.n_buckets, "runs": runs}
        )
        self.runs = runs

    def unsettled(self, lines: DataFrame) -> DataFrame:
        """Return a batch's entries, excluding known duplicates whose ``keeper`` would not change."""
        line_docs = lines.select("line_hash", col("doc_id").alias("keeper")).distinct()
        entries = self._in_buckets(
            self._summed(line_docs.withColumn("n_documents", lit(1)))
        )
        # Prevent Catalyst from pushing the anti-joins below the repartition.
        entries = evaluate_once(entries, "keeper", col("keeper"))
        for run in self.runs:
            known_duplicates = self._repeated(self._read_run(run)).toDF(
                "run_hash", "run_keeper"
            )
            join_condition = expr("line_hash = run_hash AND keeper <= run_keeper")
            entries = entries.join(
                known_duplicates.hint("merge"), join_condition, "left_anti"
            )
        return entries

    def surplus(self, lines: DataFrame) -> DataFrame:
        """Return the ``lines`` to drop based on all indexed batches, regardless of batch order."""
        totals = self._in_buckets(lines.select("line_hash").distinct())
        totals = totals.withColumns(
            {"n_documents": lit(0), "keeper": lit(None).cast("long")}
        )
        for run in self.runs:
            entries = self._read_run(run).toDF(
                "line_hash", "run_documents", "run_keeper"
            )
            totals = totals.join(entries.hint("merge"), "line_hash", "left").select(
                "line_hash",
                (col("n_documents") + zero_if_null("run_documents")).alias(
                    "n_documents"
                ),
                greatest("keeper", "run_keeper").alias("keeper"),
            )
        duplicates = lines.join(stage(self._repeated(totals)), "line_hash")
        return duplicates.filter("doc_id != keeper").select(*lines.columns)

    def _in_buckets(self, entries: DataFrame) -> DataFrame:
        """Repartition to match the runs' buckets; any other partition count may shuffle a run."""
        return entries.repartition(self.n_buckets, "line_hash")

    def _repeated(self, entries: DataFrame) -> DataFrame:
        is_duplicate = col("n_documents") >= self.rules.min_documents
        return entries.filter(is_duplicate).select("line_hash", "keeper")

    @staticmethod
    def _summed(entries: DataFrame) -> DataFrame:
        return entries.groupBy("line_hash").agg(
            F.sum("n_documents").alias("n_documents"), F.max("keeper").alias("keeper")
        )

    def _compacted(self, runs: list[dict]) -> DataFrame:
        # Read as plain files: Spark 4.1 wrongly treats a union of bucketed tables as
        # co-partitioned, which would leave counts for the same hash unmerged.
        paths = [self._run_path(run["name"]) for run in runs]
        entries = self.folder.spark.read.schema(_RUN_COLUMNS).parquet(*paths)
        return self._summed(self._in_buckets(entries))

    # Spark stores bucketing metadata only in the catalog. A run is registered as an external table
    # only while it is being written or opened; dropping the table does not delete its files.

    def _write_run(self, entries: DataFrame, level: int, batches: list[str]) -> dict:
        name = f"lines_level{level}_{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(self.n_buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(name, format="parquet", path=self._run_path(name))
        self.folder.spark.sql(f"DROP TABLE {name}")
        return {"name": name, "level": level, "batches": batches}

    def _read_run(self, run: dict) -> DataFrame:
        spark = self.folder.spark
        table = f"lines_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {table} ({_RUN_COLUMNS}) USING parquet"
            f" CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.n_buckets} BUCKETS"
            f" LOCATION {self._run_path(run['name'])!r}"
        )
        try:
            return spark.table(table)
        finally:
            spark.sql(f"DROP TABLE {table}")

    def _run_path(self, name: str) -> str:
        # The catalog resolves relative paths against the warehouse; ``parent`` is always absolute.
        return str((self.folder / name).parent / name)


def find_duplicate_lines(
    documents: DataFrame, rules: LineDedupConfig = LineDedupConfig(), n_batches: int = 4
) -> DataFrame:
    """Find the lines to drop from a corpus by adding ``n_batches`` id ranges to a new index.

    Ranges are added in descending order, so a line's ``keeper`` is in the first batch containing it.
    The result does not depend on the number of batches.
    """
    lines = stage(hash_lines(documents, rules))
    index = LineIndex(new_scratch_folder(documents.sparkSession), rules)
    probabilities = [n / n_batches for n in range(1, n_batches)]
    boundaries = {
        float("inf"),
        *lines.approxQuantile("doc_id", probabilities, 0.01),
        float("-inf"),
    }
    for high, low in pairwise(sorted(boundaries, reverse=True)):
        in_range = (col("doc_id") > low) & (col("doc_id") <= high)
        index.add(f"ids above {low}", lines.filter(in_range))
    return index.surplus(lines)


def remove_lines(documents: DataFrame, duplicate_lines: DataFrame) -> DataFrame:
    """Drop lines, returning the input ``row`` struct, ``n_lines``, ``n_dropped`` and ``kept_text``.

    Text is split on line feeds; null or empty text is a single empty line. Rows that share an id
    count as one document, but lines are removed from each row separately. Rows with a null id are
    neither counted nor modified. Text is shuffled only if the lookup is too large to broadcast.
    """
    lines_to_drop = duplicate_lines.groupBy("doc_id", "text_hash").agg(
        collect_set("line_no").alias("lost")
    )
    lines_to_drop = stage(lines_to_drop)
    if lines_to_drop.agg(total(size("lost"))).first()[0] <= MAX_BROADCAST_LINES:
        lines_to_drop = broadcast(lines_to_drop)
    df = wrap_in_struct(documents).select(
        "row", "row.doc_id", xxhash64("row.text").alias("text_hash")
    )
    df = df.join(lines_to_drop, ["doc_id", "text_hash"], "left")
    df = evaluate_once(df, "lines", _split_lines("row.text"))
    lines = col("lines")
    dropped_indices = col("lost")
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), dropped_indices)
    deduped_text = array_join(transform(kept_indices, lambda i: lines[i]), "\n")
    return df.select(
        "row",
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(dropped_indices), lit(0)).cast("long").alias("n_dropped"),
        when(dropped_indices.isNull(), empty_if_null("row.text"))
        .otherwise(deduped_text)
        .alias("kept_text"),
    )


def rebuild_documents(dedup_result: DataFrame) -> DataFrame:
    """Restore the original schema after ``remove_lines``, recomputing ``n_chars`` if present.

    Modified documents with no words left are dropped. Unmodified ones are kept, even if empty.
    """
    is_modified = col("n_dropped") > 0
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in dedup_result.schema["row"].dataType.names:
        updated_row = updated_row.withField("n_chars", length("kept_text").cast("long"))
    retained_docs = dedup_result.filter(
        ~is_modified | col("kept_text").rlike(WORD_PATTERN)
    )
    return retained_docs.select(
        inline(array(when(is_modified, updated_row).otherwise(col("row"))))
    )


def drop_repeated_lines(
    documents: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines across a corpus; see ``remove_lines`` for edge cases."""
    return rebuild_documents(
        remove_lines(documents, find_duplicate_lines(documents, rules))
    )


def _split_lines(text_col: str) -> Column:
    return split(empty_if_null(text_col), "\n")


def _ascii_lower(text: Column) -> Column:
    # ``lower`` is far cheaper than ``translate``, but would also lowercase non-ASCII letters.
    letters = "abcdefghijklmnopqrstuvwxyz"
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, letters.upper(), letters)
    )
