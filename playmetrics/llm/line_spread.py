"""Removal of boilerplate lines: lines that many different sites carry.

The sites of each distinct line are counted with HyperLogLog sketches, which merge in
partial aggregation. Where an estimate lies too close to the threshold to tell, the line's
sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.session import new_work_dir

SKETCH_BITS = 12
# Three standard errors of a sketch with 2^12 cells.
SKETCH_MARGIN = 0.05


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r\f\v"))


def _line_key(line: Column) -> Column:
    """Lines that differ only in white space at their ends are the same line."""
    return F.xxhash64(_trimmed(line))


def _text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("text_key"), F.hash(text).alias("text_check")]


def _all_lines(docs: DataFrame) -> DataFrame:
    """A row for each non-blank line of each text: its key, place and size, and the text's key, source and sizes.

    Written to disk, as several steps need the lines: texts are split and hashed once.
    """
    filled = F.filter(_lines(F.col("text")), lambda line: _trimmed(line) != "")
    lines = (docs.select("source", *_text_key(F.col("text")), F.length("text").alias("n_chars"),
                         F.transform(filled, lambda line: F.struct(
                             _line_key(line).alias("line_key"), (F.length(line) + 1).alias("size"))).alias("lines"))
             .select("*", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("place", "line"))
             .select("source", "text_key", "text_check", "n_chars", "n_lines", "place", "line.*"))
    path = new_work_dir(docs.sparkSession, "lines")
    lines.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line_key`` of every line found on at least ``min_sites`` different sources."""
    lines = lines.where("source is not null").select("source", "line_key")
    estimates = (lines.groupBy("line_key")
                 .agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("source", SKETCH_BITS).alias("sites"))
                 .where(F.col("n") >= min_sites)
                 .select("line_key", F.hll_sketch_estimate("sites").alias("sites"))
                 .where(F.col("sites") >= min_sites * (1 - SKETCH_MARGIN)))
    near = estimates.where(F.col("sites") <= min_sites * (1 + SKETCH_MARGIN)).select("line_key")
    exact = (lines.join(near, "line_key", "left_semi").distinct()
             .groupBy("line_key").agg(F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= min_sites))
    sure = estimates.where(F.col("sites") > min_sites * (1 + SKETCH_MARGIN))
    return sure.select("line_key").unionByName(exact.select("line_key"))


def _lines_to_remove(docs: DataFrame, min_sites: int, max_share: float, min_copied: int) -> DataFrame:
    """``removed``, the line keys to cut, for the ``text_key`` and ``text_check`` of each text that has any."""
    lines = _all_lines(docs)
    texts = (lines.join(spread_lines(lines, min_sites), "line_key", "left_semi")
             .groupBy("text_key", "text_check")
             .agg(F.first("n_chars").alias("n_chars"), F.first("n_lines").alias("n_lines"),
                  F.collect_set(F.struct("place", "size")).alias("at"), F.collect_set("line_key").alias("removed")))
    places = F.col("at.place")
    common = F.aggregate("at", F.lit(0), lambda total, line: total + line.size)
    in_a_row = F.size(F.array_intersect(places, F.transform(places, lambda place: place + 1))) > 0
    copied = (common > max_share * F.col("n_chars")) & (common >= min_copied) & in_a_row
    texts = texts.where(F.size("at") < F.col("n_lines")).select("text_key", "text_check", "removed", copied.alias("copied"))
    pages = texts.where(~F.col("copied"))
    boilerplate = (pages.select(F.explode("removed").alias("line_key")).groupBy("line_key")
                   .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sites))
    around_copies = (texts.where("copied").select("text_key", "text_check", F.explode("removed").alias("line_key"))
                     .join(boilerplate, "line_key", "left_semi")
                     .groupBy("text_key", "text_check").agg(F.collect_set("line_key").alias("removed")))
    return pages.drop("copied").unionByName(around_copies)


def remove_spread_lines(docs: DataFrame, *, min_sites: int = 8, max_share: float = 0.5,
                        min_copied: int = 200) -> DataFrame:
    """The documents without lines that at least ``min_sites`` different sources carry.

    A text may itself be a copy that many sites carry; copies are left to document deduplication.
    A text that has only such lines stays whole. Where they have at least ``min_copied`` characters, make
    up more than ``max_share`` of the text and some follow one another, the text is taken for a changed
    copy: it loses only the lines that also stand in at least ``min_sites`` different texts that are no
    copies. Menus and notices are shorter, so short pages lose them. Every row and column is kept; only ``text`` changes. Null texts stay null, blank lines are never
    boilerplate, and rows without a source count for no site.
    """
    docs_keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                             *_text_key(F.col("text")))
    whole = F.col("doc.text")
    rest = F.array_join(F.filter(_lines(whole), lambda line: ~F.array_contains("removed", _line_key(line))), "\n")
    text = F.when(F.col("removed").isNull(), whole).otherwise(rest)
    return (docs_keyed.join(_lines_to_remove(docs, min_sites, max_share, min_copied), ["text_key", "text_check"], "left")
            .select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]))
