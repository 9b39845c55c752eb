"""Extract the main text of web pages with a conditional random field over the blocks of a page.

A page is read into blocks: runs of text that no block-level tag divides. Each block has features of the
elements around it, the words of their classes and ids, and of its text. A linear-chain random field,
trained on labelled pages, tells which blocks belong to the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from luxlake.llm.common import ship_package
from luxlake.llm.crf import ChainCRF
from luxlake.llm.labelled_pages import labelled_pages

#: Elements that begin a new block.
BLOCKS = frozenset("""address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header html label legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr
ul""".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("iframe noscript object script style svg template textarea title".split())
#: Elements that end an open paragraph, and those that cannot be nested without a container.
_ALONE = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that are features when they stand around a block.
AROUND = ("article", "main", "section", "nav", "header", "footer", "aside", "form", "button", "label", "dialog", "figure", "blockquote",
          "pre", "table", "li", "p", "h1", "h2", "h3", "div")
#: Words of classes, ids and roles that tell what an element holds.
MEANINGS = {
    "advert": "ad ads adv advert adverts advertisement advertising banner promo promoted promotion sponsor sponsored",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation navi tabs toc toolbar",
    "side": "aside more popular recommended related side sidebar trending widget widgets",
    "notice": "alert banner consent cookie cookies dialog gdpr modal newsletter notice overlay paywall popup signup subscribe warning",
    "comment": "comment commentlist comments discussion disqus replies reply respond",
    "share": "follow share sharing social",
    "edge": "copyright foot footer head header legal masthead",
    "content": "article body content entry main post story text",
}
_WORDS = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")
_HIDDEN_END = re.compile(f"</({'|'.join(sorted(HIDDEN))})(?=[\\s/>])", re.IGNORECASE)


@lru_cache(maxsize=10_000)
def _meaning(name: str) -> frozenset[str]:
    words = set(_WORDS.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
    return frozenset(k for k, v in MEANINGS.items() if words & set(v.split()))


class _Reader(HTMLParser):
    """Collects ``(text, elements around it, meanings, characters in links)`` for each block.

    Markup may omit tags as HTML allows. An element whose text is hidden ends at its end tag, at the end of an element
    around it, or at the first block if its end tag is missing.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, frozenset, frozenset, int]] = []
        #: Open elements, each with the names and meanings of all elements from the page down to it.
        self.open: list[tuple[str, frozenset, frozenset]] = [("", frozenset(), frozenset())]
        self.nested = Counter()
        self.text: list[str] = []
        self.hidden: str | None = None
        self.inside_hidden = Counter()
        self.ends_ahead = Counter(t.lower() for t in _HIDDEN_END.findall(html))
        self.linked, self.in_link = 0, False

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            self.blocks.append((text, *self.open[-1][1:], self.linked))
        self.text, self.linked, self.in_link = [], 0, False

    def _stays_hidden(self, tag: str) -> bool:
        """Whether the start of ``tag`` still belongs to the hidden element."""
        if tag not in BLOCKS:
            return True
        if tag == "body" or self.ends_ahead[self.hidden] <= 0:
            return False
        return self.hidden != "svg" or self.inside_hidden["foreignobject"] > 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if self._stays_hidden(tag):
                self.inside_hidden[tag] += 1
                return
            self.hidden = None
        if tag in HIDDEN:
            self.hidden, self.inside_hidden = tag, Counter()
        elif tag in BLOCKS:
            self._end_block()
            if self.open[-1][0] in _ALONE.get(tag, ()) or self.open[-1][0] == "p":
                self.nested[self.open.pop()[0]] -= 1
            _, around, meanings = self.open[-1]
            own = _meaning(" ".join(v or "" for k, v in attrs if k in ("class", "id", "role")))
            self.open.append((tag, around | {tag}, meanings | own))
            self.nested[tag] += 1
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.in_link = True

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN and tag not in BLOCKS or tag in ("p", "div", "li"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.ends_ahead[tag] -= 1
        if self.hidden:
            if self.inside_hidden[tag] > 0:
                self.inside_hidden[tag] -= 1
                return
            if tag != self.hidden and not self.nested[tag]:
                return
            closed, self.hidden = self.hidden, None
            if tag == closed:
                return
        if tag in BLOCKS:
            self._end_block()
            while self.nested[tag]:
                name = self.open.pop()[0]
                self.nested[name] -= 1
                if name == tag:
                    break
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) * self.in_link


def read_blocks(html: str | None) -> list[tuple[str, frozenset, frozenset, int]]:
    """Blocks of a page in order. Markup that is cut off or badly nested is read as far as it goes."""
    reader = _Reader(html or "")
    reader.feed(html or "")
    reader.close()
    reader._end_block()
    return reader.blocks


def _features(blocks: list[tuple[str, frozenset, frozenset, int]]) -> np.ndarray:
    rows = []
    for i, (text, tags, meanings, linked) in enumerate(blocks):
        n, inside = len(text), bool(tags & {"article", "main"})
        rows.append([1, *(t in tags for t in AROUND), *(m in meanings for m in MEANINGS),
                     inside and "header" in tags, "content" in meanings and "header" in tags, min(n, 1000) / 500, n < 25, n > 120,
                     min(linked / n, 1), linked > 0.6 * n, text[-1] in ".!?:", "©" in text, i == 0, i == len(blocks) - 1])
    return np.array(rows, dtype=float)


class PageModel:
    """The random field, trained on labelled pages."""

    def __init__(self, pages: list[list[tuple[str, bool]]] | None = None):
        sequences, labels = [], []
        for page in pages or labelled_pages():
            # The label of a block is that of the part in which it ends.
            blocks, tags, seen = read_blocks("".join(p for p, _ in page)), [], 0
            for k, (_, main) in enumerate(page):
                count = len(read_blocks("".join(p for p, _ in page[: k + 1])))
                tags += [int(main)] * (count - seen)
                seen = max(seen, count)
            if blocks:
                sequences.append(_features(blocks))
                labels.append(np.array(tags[: len(blocks)]))
        self.field = ChainCRF(sequences, labels, 2)

    def main_text(self, html: str | None) -> str:
        """Text of the article's blocks, joined by line feeds; empty if there is none."""
        blocks = read_blocks(html)
        if not blocks:
            return ""
        return "\n".join(b[0] for b, keep in zip(blocks, self.field.decode(_features(blocks))) if keep)


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    Character references are decoded and white space inside a block becomes one space. Null and empty
    pages have an empty text. Repeated rows are all returned; other columns are ignored.
    """
    shared = ship_package(pages.sparkSession).sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [shared.value.main_text(h) for h in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.selectExpr("cast(page_id as bigint) page_id", "url", "html").mapInPandas(run, "page_id bigint, url string, text string, n_chars bigint")
