"""The main text of web pages: a conditional random field decides for the blocks of a page in turn.

A page is cut at the tags that start or end a block. Each block is described by the tags, classes and ids around it and by
its text; the field weighs these against each other and against the label of the block before, and Viterbi's algorithm
finds the best sequence. It is trained on labelled pages.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parcelstat.llm.page_samples import LAYOUTS, WORDS
from parcelstat.llm.wordhash import small_batches
from parcelstat.session import table_path

_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br input".split())
#: Elements without content of their own. A head may lack its end tag; what it holds has no text apart from the title.
_VOID = set("area base br col embed head hr img input link meta source track wbr".split())
#: An element of HTML ends a drawing that lacks its end tag.
_NOT_DRAWN = "b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|embed|h[1-6]|head|hr|i|img|li|menu|meta|nobr|ol|p|pre|ruby|s|small|span|strong|strike|sub|sup|table|tt|u|ul|var|article|aside|footer|header|main|nav|section"
#: Parts without text of the page, then other tags.
_MARKUP = re.compile(
    "|".join(
        (
            r"<!--.*?(?:-->|\Z)",
            r"<(script|style|noscript|template|textarea|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)",
            r"<title\b[^>]*>.*?(?:</title\s*>|(?=</head\b|<body\b)|\Z)",
            rf"<svg\b[^>]*(?:(?<=/)>|>[^<]*+(?:(?:<foreignObject\b.*?</foreignObject\s*>|<(?!/svg\b|/?(?:{_NOT_DRAWN})[\s/>]))[^<]*+)*+(?:</svg\s*>)?)",
            # Without an end tag of their own, these end with the block they are in.
            *(
                rf"<{x}\b[^>]*>(?:[^<]*+(?:<(?!/?{x}\b)[^<]*+)*+</{x}\s*>|[^<]*+(?:(?:<!--.*?-->|</?(?:{'|'.join(sorted(_INLINE))}|option|optgroup)(?=[\s/>]))[^<]*+)*+)"
                for x in ("button", "select")
            ),
            r"<[!?][^>]*>",
            r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"<]*"|'[^'<]*'|[^'"<>])*+)>""",
        )
    ),
    re.DOTALL | re.IGNORECASE,
)
#: An element of these ends by the start of another one of the same row.
_CLOSED_BY = {t: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for t in group}
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_MAIN = re.compile(r"\bdata-main\b")


class _Around:
    """The open elements of a page with what blocks need to know of them, kept up to date so that depth costs nothing."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, tuple[str, ...], bool]] = []
        self.tags: Counter[str] = Counter()
        self.names: Counter[str] = Counter()
        self.mains = 0
        self.known: tuple[str, ...] | None = ()

    def _count(self, element: tuple[str, tuple[str, ...], bool], step: int) -> None:
        tag, own, main = element
        self.tags[tag] += step
        self.mains += step * main
        for name in (tag, *own) if tag not in _INLINE else ():
            self.names[name] += step
            if self.names[name] == (step > 0):
                self.known = None  # a name came or went
            if not self.names[name]:
                del self.names[name]

    def open(self, tag: str, own: tuple[str, ...], main: bool) -> None:
        self.stack.append((tag, own, main))
        self._count(self.stack[-1], 1)

    def close(self, tag: str) -> None:
        """Ends the innermost element of this tag with all inside it; a surplus end tag does nothing."""
        while self.tags[tag]:
            element = self.stack.pop()
            self._count(element, -1)
            if element[0] == tag:
                return

    def make_way(self, tag: str) -> None:
        """Ends the element that the start of this one ends, if only inline elements are open in it."""
        for other, *_ in reversed(self.stack[-5:] if tag in _CLOSED_BY else ()):
            if other in _CLOSED_BY[tag]:
                return self.close(other)
            if other not in _INLINE:
                return None
        return None

    def sorted_names(self) -> tuple[str, ...]:
        if self.known is None:
            self.known = tuple(sorted(self.names))
        return self.known


def blocks(html: str) -> list[tuple[str, tuple[str, ...], float, bool]]:
    """The blocks of a page in order: text, names around it (tags, and words of classes, ids and roles), the share of its text
    inside links, and whether it is labelled as main text. Missing and surplus end tags are tolerated."""
    out: list[tuple[str, tuple[str, ...], float, bool]] = []
    around = _Around()
    pieces: list[str] = []
    linked = at = 0

    def end() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                out.append((text, around.sorted_names(), min(1.0, linked / len(text)), around.mains > 0))
            pieces.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            linked += len(text) * (around.tags["a"] > 0)

    for m in _MARKUP.finditer(html):
        read(html[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag not in _INLINE:
            end()
        elif tag == "br":
            pieces.append(" ")
        if m[2]:
            around.close(tag)
            continue
        around.make_way(tag)
        if tag not in _VOID:
            own = tuple("." + w for x in _NAMED.findall(m[4]) for w in re.findall("[a-z]+", "".join(x).lower()))
            around.open(tag, own, bool(_MAIN.search(m[4])))
    read(html[at:])
    end()
    return out


def block_features(page: list[tuple[str, tuple[str, ...], float, bool]]) -> list[tuple[str, ...]]:
    """What the field knows of each block."""
    out = []
    for text, names, linked, _ in page:
        size = len(text)
        own = "tiny" if size < 20 else "short" if size < 80 else "long" if size < 400 else "very long"
        out.append((*names, own, "linked" if linked > 0.5 else "unlinked", "sentence" if text[-1] in ".!?:;\"”" else "phrase", *("©" * ("©" in text))))
    return out


class Field:
    """A linear-chain conditional random field with labels 0 (other) and 1 (main text)."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.moves = np.zeros((2, 2))
        self.first = 0.0

    def emissions(self, page: list[tuple[str, ...]]) -> list[float]:
        """How much speaks for main text rather than other, by block."""
        return [sum(self.weights.get(f, 0.0) for f in x) for x in page]

    def decoded(self, page: list[tuple[str, ...]]) -> list[int]:
        """The most probable labels of all blocks together (Viterbi)."""
        (aa, ab), (ba, bb) = self.moves.tolist()
        back: list[tuple[int, int]] = []
        a, b = 0.0, self.first
        for i, x in enumerate(self.emissions(page)):
            if i:
                back.append((int(b + ba > a + aa), int(b + bb > a + ab)))
                a, b = max(a + aa, b + ba), max(a + ab, b + bb)
            b += x
        label = int(b > a)
        out = [label]
        for step in reversed(back):
            label = step[label]
            out.append(label)
        return out[::-1] if page else []

    def fit(self, pages: list[tuple[list[tuple[str, ...]], list[int]]], rounds: int = 60, rate: float = 0.3, decay: float = 0.002) -> Field:
        """Raises the likelihood of the labels by gradient steps, with sums over all sequences from forward and backward
        passes; steps adapt to each weight."""
        squares: dict[str, float] = {}
        moved = np.full((2, 2), 1e-8)
        for _ in range(rounds):
            for page, labels in pages:
                x = np.array(self.emissions(page))
                n = len(x)
                score = np.stack([np.zeros(n), x], axis=1)
                score[0, 1] += self.first
                ahead, behind = score.copy(), np.zeros((n, 2))
                for i in range(1, n):
                    ahead[i] += np.logaddexp(*(ahead[i - 1][:, None] + self.moves))
                for i in range(n - 2, -1, -1):
                    behind[i] = np.logaddexp(*(self.moves + score[i + 1] + behind[i + 1]).T)
                total = np.logaddexp(*ahead[-1])
                wrong = np.array(labels) - np.exp(ahead[:, 1] + behind[:, 1] - total)
                slope: dict[str, float] = {}
                for features, e in zip(page, wrong.tolist(), strict=True):
                    for f in features:
                        slope[f] = slope.get(f, 0.0) + e
                for f, g in slope.items():
                    g -= decay * self.weights.get(f, 0.0)
                    squares[f] = squares.get(f, 1e-8) + g * g
                    self.weights[f] = self.weights.get(f, 0.0) + rate * g / squares[f] ** 0.5
                step = np.zeros((2, 2))
                for i in range(1, n):
                    step -= np.exp(ahead[i - 1][:, None] + self.moves + score[i] + behind[i] - total)
                    step[labels[i - 1], labels[i]] += 1
                moved += step**2
                self.moves += rate * step / moved**0.5
                self.first += 0.02 * float(wrong[0])
        return self


def sample_pages(copies: int = 6, seed: int = 0) -> list[str]:
    """Labelled pages from :data:`~parcelstat.llm.page_samples.LAYOUTS`, with made-up sentences. In some copies the tags that
    tell most are plain ``div``, so that classes and texts get their weight too."""
    rng = random.Random(seed)
    out = []
    for layout in LAYOUTS:
        for k in range(copies):
            page = re.sub(r"\{\}", lambda _: " ".join(rng.choices(WORDS, k=rng.choice((4, 9, 16, 40)))).capitalize() + rng.choice(("", ".", ".", ".")), layout)
            out.append(re.sub(r"(</?)(article|main|section|header)\b", r"\1div", page) if k % 3 == 2 else page)
    return out


def trained_field(pages: list[str]) -> Field:
    """Learns from labelled pages (see :func:`blocks`)."""
    cut = [blocks(x) for x in pages]
    return Field().fit([(block_features(x), [int(b[3]) for b in x]) for x in cut if x])


def extracted(pages: DataFrame, field: Field) -> DataFrame:
    """page_id, url, text and n_chars for each row of ``pages`` (page_id, url, html).

    The text joins the blocks that ``field`` takes for main text by line breaks; white space within a block counts as one
    space. Null and empty pages, and pages without main text, give an empty text. Repeated rows stay; further columns are
    ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            texts = []
            for html in batch["html"].to_pylist():
                page = blocks(html or "")
                texts.append("\n".join(b[0] for b, main in zip(page, shared.value.decoded(block_features(page)), strict=True) if main))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(rows, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page, without menus, notices, adverts, forms and comments."""
    return extracted(spark.read.parquet(table_path(sf_dir, "pages")), trained_field(sample_pages()))
