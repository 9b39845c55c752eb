"""Fill-in-the-middle training texts: a document is cut in three and its middle is moved to the end.

Cuts fall between units, by default lines. Every text gets an indexable skip list over its units. The
bottom lane has a link for each unit, each express lane a link for every ``STEP`` links of the lane below,
and all links carry their width in units and in code points. Going down the lanes by accumulated
widths finds the code point at which any unit starts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxlake.llm.common import ship_package

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A unit of text: one line with its line feed. The units of a text must cover it.
LINE = r"[^\n]*\n|[^\n]+"
#: Links of a lane that one link of the next lane spans.
STEP = 16


class SkipList:
    """Lanes of links over units of the given widths, in code points."""

    def __init__(self, widths: list[int]):
        self.lanes = [([1] * len(widths), widths)]
        while len(self.lanes[-1][0]) > STEP:
            units, chars = self.lanes[-1]
            starts = range(0, len(units), STEP)
            self.lanes.append(([sum(units[i: i + STEP]) for i in starts], [sum(chars[i: i + STEP]) for i in starts]))

    def seek(self, rank: int) -> int:
        """Code points before the unit ``rank``, counted from 0."""
        link = passed = position = 0
        for units, chars in reversed(self.lanes):
            link *= STEP
            while link < len(units) and passed + units[link] <= rank:
                passed, position, link = passed + units[link], position + chars[link], link + 1
        return position


def _numbers(doc_id: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else int(doc_id)}".encode()).hexdigest()
    return [int(digest[i: i + 8], 16) for i in range(0, 32, 8)]


def move_middle(text: str, numbers: list[int], unit: re.Pattern, moved: int, suffix_first: int) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text, drawn by four whole numbers."""
    widths = list(map(len, unit.findall(text)))
    n = len(widths)
    if not text or numbers[2] % 100 >= moved or PREFIX in text or SUFFIX in text or MIDDLE in text:
        return n, "plain", None, None, text
    lanes = SkipList(widths)
    start, end = sorted(lanes.seek(h % (n + 1)) for h in numbers[:2])
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if numbers[3] % 100 < suffix_first:
        return n, "spm", start, end - start, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return n, "psm", start, end - start, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(documents: DataFrame, seed: int = 7, unit: str = LINE, moved: int = 100, suffix_first: int = 50) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every document.

    ``n`` counts the units. The two cuts are drawn from ``seed`` and ``doc_id`` alone, so they don't change
    with the partitioning. ``moved`` per cent of the texts are rearranged; ``suffix_first`` per cent of
    those have the form ``spm`` (suffix, prefix, middle), the others ``psm``.

    Null texts count as empty. Empty texts and texts that hold one of the marks keep the form ``plain``,
    with null lengths. Repeated rows are all returned, and alike. Rows with a null ``doc_id`` share one draw. Other columns are
    ignored.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pattern = re.compile(unit)
        for batch in batches:
            ids = batch["doc_id"].astype("Int64")
            rows = [move_middle(t, _numbers(None if pd.isna(i) else i, seed), pattern, moved, suffix_first)
                    for i, t in zip(ids, batch["text"])]
            out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            out.insert(0, "doc_id", ids.array)
            yield out.astype({"n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``.

    No text holds a mark and marks share no part with each other, so the first mark found is the true one.
    """
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # nothing stands before the first mark
    joined = lambda *order: F.concat(*[F.get(parts, F.lit(i)) for i in order])
    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)
