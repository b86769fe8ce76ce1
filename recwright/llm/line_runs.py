"""Removal of lines that stand in many documents, by levelled sorted runs of line hashes.

Documents arrive in batches.  A run is a table of line hashes, sorted by hash, with the
number of documents that hold each line.  A new batch is merge-anti-joined with the runs,
which drops lines already known to be common, and what is left becomes a run of its own.
When a level is full, its runs are merged into one run of the next level.  So a line is
written again only once per level, however many batches there are.  All of it is built
from DataFrame functions.
"""

from __future__ import annotations

import string
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recwright.session import fresh_folder

SPACE = " \t\n\x0b\x0c\r"


def wide_hash(value: Column) -> Column:
    """A 128-bit hash as a struct of two integers, ``hi`` and ``lo``."""
    return F.struct(F.xxhash64(value).alias("hi"), F.xxhash64(F.lit(1), value).alias("lo"))


def line_hashes(text: Column, min_chars: int = 1) -> Column:
    """For each line of ``text``, the hash of the line without outer white space and with A-Z
    in lower case; null for lines of fewer than ``min_chars`` characters."""
    def key(line: Column) -> Column:
        # lower() is much faster, and changes only A-Z where all characters are single bytes
        ascii_only = F.octet_length(line) == F.length(line)
        line = F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
        return F.btrim(line, F.lit(SPACE))

    return F.transform(F.transform(F.split(text, "\n"), key), lambda key: F.when(F.length(key) >= min_chars, wide_hash(key)))


@dataclass
class LineRuns:
    """The line counts of a growing collection, kept as runs in ``folder``.

    ``runs`` lists the level and the path of each run.  Pass it again with the same settings to
    go on with the collection later.  A line in ``common_from`` documents or more is common.
    """

    spark: SparkSession
    folder: str
    common_from: int = 10
    runs_per_level: int = 3
    runs: list[tuple[int, str]] = field(default_factory=list)

    def counts(self, *paths: str) -> DataFrame:
        """``hi``, ``lo`` and ``docs`` over the given runs, all runs by default; a line may stand in several."""
        if not (paths or self.runs):
            return self.spark.createDataFrame([], "hi long, lo long, docs long")
        return self.spark.read.schema("hi long, lo long, docs long").parquet(*(paths or [p for _, p in self.runs]))

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-{uuid.uuid4().hex}"
        counts.sortWithinPartitions("hi", "lo").write.parquet(path)
        self.runs.append((level, path))

    def add(self, lines: DataFrame) -> None:
        """Count a new batch: one row with ``hi`` and ``lo`` for each different line of each document."""
        new = lines.groupBy("hi", "lo").agg(F.count("*").alias("docs"))
        for _, path in self.runs:
            known = self.counts(path).filter(F.col("docs") >= self.common_from).select("hi", "lo")
            new = new.join(known, ["hi", "lo"], "left_anti")
        self._write(new, 0)
        level = 0
        while len(full := [p for at, p in self.runs if at == level]) >= self.runs_per_level:
            merged = self.counts(*full).groupBy("hi", "lo").agg(F.sum("docs").alias("docs"))
            self.runs = [run for run in self.runs if run[1] not in full]
            self._write(merged, level + 1)
            level += 1

    def common(self) -> DataFrame:
        """``hi`` and ``lo`` of the common lines."""
        total = self.counts().groupBy("hi", "lo").agg(F.sum("docs").alias("docs"))
        return total.filter(F.col("docs") >= self.common_from).select("hi", "lo")


def _without(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the ascending positions ``dropped``."""
    lines = F.split(text, "\n")
    before, after = F.concat(F.array(F.lit(-1)), dropped), F.concat(dropped, F.array(F.size(lines)))
    gone = F.flatten(F.zip_with(before, after, lambda a, b: F.concat(F.array_repeat(F.lit(False), b - a - 1), F.array(F.lit(True)))))
    # both arrays are bound once, so that they are not built anew for each line; joining leaves out nulls
    bound = F.array(F.struct(lines.alias("lines"), gone.alias("gone")))
    return F.transform(bound, lambda x: F.array_join(
        F.transform(x["lines"], lambda line, at: F.when(~F.get(x["gone"], at), line)), "\n"))[0]


def drop_common_lines(docs: DataFrame, text_col: str = "text", common_from: int = 10, min_chars: int = 1,
                      batches: int = 6) -> DataFrame:
    """All columns of ``docs`` plus ``n_lines``, ``n_dropped`` and ``kept``, the text without common lines.

    A line is common if ``common_from`` documents or more hold it, up to outer white space and
    the case of A-Z, and if it has ``min_chars`` characters then; it goes in every document.
    Each row counts as a document, repeated rows and null ids included.  A null or empty text is
    one empty line, which stays for ``min_chars`` of 1 or more.  The new columns replace any of the same names.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    folder = fresh_folder(spark, "common-lines")
    # copies of a text have the same lines, so a text is known by its hash
    hashed = docs.select(wide_hash(text).alias("id"), line_hashes(text, min_chars).alias("lines"))
    hashed.withColumn("batch", F.pmod("id.lo", F.lit(batches))).write.partitionBy("batch").parquet(f"{folder}/lines")
    hashed = spark.read.schema("id struct<hi:long,lo:long>, lines array<struct<hi:long,lo:long>>, batch int").parquet(
        f"{folder}/lines")

    runs = LineRuns(spark, f"{folder}/runs", common_from)
    for batch in range(batches):
        different = F.array_distinct(F.filter("lines", lambda x: x.isNotNull()))
        runs.add(hashed.filter(F.col("batch") == batch).select(F.inline(different)))

    placed = hashed.select("id", F.posexplode("lines").alias("at", "line")).select("id", "at", "line.*")
    dropped = placed.join(runs.common(), ["hi", "lo"]).groupBy("id.hi", "id.lo").agg(F.sort_array(F.collect_set("at")).alias("at"))
    found = docs.select(F.struct("*").alias("doc"), wide_hash(text).alias("id")).select("doc", "id.*").join(dropped, ["hi", "lo"], "left")
    text = F.coalesce(F.col("doc")[text_col], F.lit(""))
    new = {"n_lines": F.size(F.split(text, "\n")).cast("long"), "n_dropped": F.coalesce(F.size("at"), F.lit(0)).cast("long"),
           "kept": F.when(F.col("at").isNull(), text).otherwise(_without(text, F.col("at")))}
    return found.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in new],
                        *[value.alias(name) for name, value in new.items()])
