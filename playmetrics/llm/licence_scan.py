"""Licence scan: which passages of a text are, nearly word for word, a known licence or notice.

A passage is any run of words, within a line or over many. Passages and templates are compared
by the Dice coefficient of their distinct word pairs: twice the pairs in both, divided by the sum
of the pairs of each. A passage needs a certain number of the template's pairs, so a template is
compared only with texts that have as many. It begins with the template's first pair, or with
another one where the text has none just before, and ends with any. From each beginning the
counts grow word by word, so long texts of many licences take time in proportion to their length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.licence_templates import all_templates

BLANK_LINE = r"\n[ \t\r]*\n\s*"
TEMPLATES_SCHEMA = ("templates array<struct<licence: string, opening: string, size: int, least: int, longest: int, "
                    "pairs: array<string>>>, known array<string>")


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _pieces(text: Column) -> Column:
    """The text cut before every word: each piece is a word and what stands between it and the next."""
    return F.split(F.regexp_replace(text, r"^[^\p{L}\p{N}]+", ""), r"(?<![\p{L}\p{N}])(?=[\p{L}\p{N}])")


def _word_pairs(text: Column) -> Column:
    """Pairs of neighbouring words in lower case, in text order."""
    words = F.split(F.lower(F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))), " ")
    return _bind(words, lambda w: F.zip_with(
        F.slice(w, F.lit(1), F.size(w) - 1), F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.concat_ws(" ", a, b)))


def _with_previous(pairs: Column) -> Column:
    """Each pair with the place where it last stood before, or -1, in text order."""
    placed = F.sort_array(F.transform(pairs, lambda pair, k: F.struct(pair.alias("pair"), k.alias("place"))))
    return _bind(placed, lambda x: F.sort_array(F.transform(x, lambda here, k: F.struct(
        here.place.alias("place"),
        F.when(F.get(x, k - 1).pair == here.pair, F.get(x, k - 1).place).otherwise(-1).alias("previous"),
        here.pair.alias("pair")))))


def _passages(pairs: Column, template: Column, min_dice: float) -> Column:
    """For each place where a passage like the template can begin, the best such passage."""

    def best_from(marked: Column, first: Column) -> Column:

        def extend(seen: Column, here: Column) -> Column:
            new = (here.previous < first).cast("int")
            own, both = seen.own + new, seen.both + F.when(here.known, new).otherwise(0)
            better = here.known & (2 * both - own >= seen.gain) & (2.0 * both / (own + template.size) >= min_dice)
            return F.struct(own.alias("own"), both.alias("both"),
                            F.when(better, 2 * both - own).otherwise(seen.gain).alias("gain"),
                            F.when(better, 2.0 * both / (own + template.size)).otherwise(seen.dice).alias("dice"),
                            F.when(better, here.place).otherwise(seen.last).alias("last"))

        none = F.struct(F.lit(0).alias("own"), F.lit(0).alias("both"), F.lit(0).alias("gain"),
                        F.lit(0.0).alias("dice"), F.lit(-1).alias("last"))
        return F.aggregate(F.slice(marked, first + 1, template.longest), none, extend, lambda best: F.struct(
            best.gain.alias("gain"), best.dice.alias("dice"), (-first).alias("before"),
            template.licence.alias("licence"), best.last.alias("last")))

    def search(marked: Column) -> Column:
        begins = F.filter(marked, lambda x, k: x.known & (
            x.opening | (k == 0) | ~F.coalesce(F.get(marked, k - 1).known, F.lit(False))))
        return F.filter(F.transform(begins, lambda x: best_from(marked, x.place)), lambda found: found.last >= 0)

    return _bind(F.transform(pairs, lambda x: F.struct(
        x.place.alias("place"), x.previous.alias("previous"), (x.pair == template.opening).alias("opening"),
        F.array_contains(template.pairs, x.pair).alias("known"))), search)


def _without_overlaps(found: Column) -> Column:
    """Of passages that share words, the one with the most pairs in common with its template."""
    return _bind(F.reverse(F.array_sort(found)), lambda ordered: F.aggregate(
        ordered, F.slice(ordered, 1, 0), lambda kept, new: F.when(
            F.exists(kept, lambda old: (-new.before <= old.last + 1) & (-old.before <= new.last + 1)), kept)
        .otherwise(F.concat(kept, F.array(new)))))


def _templates(templates: list[tuple[str, str]], min_dice: float) -> tuple[list, list]:
    rows = []
    for name, text in templates:
        words = re.sub(r"[\W_]+", " ", text.lower()).split()
        pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:])})
        least = max(math.ceil(len(pairs) * min_dice / (2 - min_dice) - 1e-9), 1)
        rows.append((name, " ".join(words[:2]), len(pairs), least, math.ceil(2 * len(words) / min_dice), pairs))
    return rows, sorted({pair for row in rows for pair in row[-1]})


def scan_licences(docs: DataFrame, *, min_dice: float = 0.85,
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every passage of a document that matches a licence template.

    Returns ``doc_id``, ``part``, ``position``, ``licence``, ``dice`` and ``matched_text``. A
    passage that fills a ``line``, a ``block`` between blank lines or the whole ``text`` is called
    so, with the number of the line or block from 0; any other is a ``passage``, with the number of
    its first word. Of overlapping passages the one with the most in common with its template
    counts. A passage may have repeated words between those of the template, up to over twice the
    template's length. Short notices also match without one of their words ("under the MIT License").
    Repeated rows give repeated results; null and empty texts match nothing;
    other columns are ignored.
    """
    known = docs.sparkSession.createDataFrame(
        [_templates(all_templates() if templates is None else templates, min_dice)], TEMPLATES_SCHEMA)
    text = F.col("text")
    likely = _bind(F.array_intersect("pairs", "known"), lambda shared: F.filter(
        "templates", lambda t: F.size(F.array_intersect(shared, t.pairs)) >= t.least))
    found = _bind(likely, lambda likely: F.when(F.size(likely) > 0, _bind(
        _with_previous(F.col("pairs")), lambda pairs: _without_overlaps(F.flatten(
            F.transform(likely, lambda t: _passages(pairs, t, min_dice)))))))
    pieces = F.col("pieces")
    # The outer form keeps Spark from computing the passages once more to see whether there are any.
    passages = (docs.where(text.isNotNull())
                .select(F.col("doc_id").cast("long"), "text", _word_pairs(text).alias("pairs"))
                .crossJoin(F.broadcast(known))
                .select("doc_id", "text", F.explode_outer(found).alias("found")).where("found is not null")
                .select("doc_id", "found", _pieces(text).alias("pieces"), (-F.col("found.before")).alias("first"),
                        F.regexp_extract(text, r"^[^\p{L}\p{N}]*", 0).alias("lead")))
    n_words = F.col("found.last") - F.col("first") + 2
    cut = passages.select(
        "doc_id", "found", "first", F.concat("lead", F.array_join(F.slice(pieces, 1, F.col("first")), "")).alias("before"),
        F.array_join(F.slice(pieces, F.col("first") + 1, n_words), "").alias("words"),
        (F.col("first") + n_words == F.size(pieces)).alias("at_end"))
    before, words, at_end = F.col("before"), F.col("words"), F.col("at_end")
    matched = F.regexp_replace(words, r"\s[^\p{L}\p{N}]*$", "")
    own_lines = before.rlike(r"(^|\n)[^\p{L}\p{N}\n]*$") & (at_end | words.rlike(r"\n[^\p{L}\p{N}]*$"))
    own_blocks = (before.rlike(rf"(^|{BLANK_LINE})[^\p{{L}}\p{{N}}\n]*$")
                  & (at_end | words.rlike(rf"{BLANK_LINE}[^\p{{L}}\p{{N}}]*$")) & ~matched.rlike(BLANK_LINE))
    part = (F.when(own_lines & ~F.contains(matched, F.lit("\n")), "line")
            .when(at_end & ~before.rlike(r"[\p{L}\p{N}]"), "text")
            .when(own_blocks, "block").otherwise("passage"))
    return (cut.withColumn("matched_text", matched)
            .select("doc_id", part.alias("part"),
                    F.when(part == "line", F.size(F.split(before, "\n")) - 1)
                    .when(part == "block", F.size(F.split(before, BLANK_LINE)) - 1)
                    .when(part == "text", 0).otherwise(F.col("first")).alias("position"),
                    "found.licence", "found.dice", "matched_text"))
