"""Spans that regular expressions find in a text, with their positions, as Spark expressions.

A span is a struct of ``start`` and ``end`` (code points, end exclusive), ``rank`` (the
place of its kind in the order the caller gives), ``kind``, ``text`` and ``score``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,rank:int,kind:string,text:string,score:double>"
CONTEXT_CHARS = 48
#: Matches placed together. Spans are appended to short lists, which are joined at the end.
BLOCK = 256


def find_spans(text: Column, kind: str, rank: int, pattern: str,
               score: Callable[[Column, Column], Column], hint: Column) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` that ``score`` does not make null.

    ``score`` gets the matched text and the text just before it, back to the match before.
    The gaps between matches and the matches themselves give the positions, so a text is
    read twice however many matches it has. ``pattern`` must not match the empty string.
    ``hint`` is a cheap test that every text with a match passes; other texts are not searched.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    measured = F.transform(found, lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), F.coalesce(F.length(x["hit"]), F.lit(0)).alias("size"),
        x["hit"].alias("hit"),
        F.when(x["hit"].isNotNull(), score(x["hit"], F.right(x["gap"], F.lit(CONTEXT_CHARS))))
        .cast("double").alias("score")))

    nothing = F.array().cast(f"array<{SPAN}>")

    def place(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        span = F.struct(start.alias("start"), (start + x["size"]).alias("end"),
                        F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        x["hit"].alias("text"), x["score"].alias("score"))
        return F.struct((start + x["size"]).alias("at"),
                        F.when(x["score"].isNull(), state["spans"])
                        .otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    def start_block(state: Column, block: Column) -> Column:
        chars = F.aggregate(block, F.lit(0), lambda total, x: total + x["gap"] + x["size"])
        return F.struct((state["at"] + chars).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))

    def spans(matches: Column) -> Column:
        first = F.sequence(F.lit(1), F.size(matches), F.lit(BLOCK))
        return F.transform(F.array(F.transform(first, lambda i: F.slice(matches, i, BLOCK))), spans_of_blocks)[0]

    def spans_of_blocks(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
                             start_block, lambda state: state["starts"])
        return F.flatten(F.zip_with(blocks, starts, lambda block, start: F.aggregate(
            block, F.struct(start.alias("at"), nothing.alias("spans")), place, lambda state: state["spans"])))

    return F.when(hint, F.transform(F.array(measured), spans)[0]).otherwise(nothing)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span in the order given, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
