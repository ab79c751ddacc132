"""Main text of web pages: boosted trees over DOM nodes.

Each container element of a page is described by its tag and attribute words, its depth, how dense
its subtree is in text and links, and how it stands among its siblings.  Boosted regression trees
tell elements that hold main text from those that hold none.  Decoding goes from the root down: once
an element is rejected, all below it is, so no choice contradicts one above it.

The trees learn from pages composed at random, where the origin of every text is known.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import batched
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.llm.storage import read_table

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_SILENT = set("script style head title template noscript iframe svg object".split())
_IN_HEAD = _SILENT | {"base", "link", "meta"}
_BLOCKS = set(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_SAME_CLOSE = {"li": {"ul", "ol", "menu"}, "dd": {"dl"}, "dt": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}}
# Words in tags, classes and ids that often say what an element is for.
_HINTS = (
    "article main content post entry story text body nav menu header footer aside sidebar comment comments reply"
    " ad ads advert banner promo sponsored cookie notice consent popup form login subscribe newsletter related share social"
    " breadcrumb widget copyright p h1 h2 h3 li ul div section blockquote table"
).split()


class Page(HTMLParser):
    """Container elements of a page and its text blocks, each with the element it stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.words, self.links, self.chars, self.inner = [-1], [("page",)], [0], [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self._open, self._run, self._inside = [("", 0)], [], {"silent": 0, "link": 0}
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self.blocks.append((self._open[-1][1], text))
        self._run = []

    def _close(self, depth: int) -> None:
        closed = self._open[depth:]
        if any(tag in _BLOCKS for tag, _ in closed):
            self._flush()
        for tag, _ in closed:
            self._count(tag, -1)
        del self._open[depth:]

    def _count(self, tag: str, step: int) -> None:
        if tag in _SILENT:
            self._inside["silent"] += step
        elif tag == "a":
            self._inside["link"] += step

    def _leave_head(self) -> None:
        """The end tag of ``head`` may be left out; whatever can't stand there ends it."""
        if self._open[-1][0] == "head":
            self._close(len(self._open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._leave_head()
        if tag == "br":
            self._run.append(" ")
        if tag in _BLOCKS:
            self._flush()
            stops = _SAME_CLOSE.get(tag, _BLOCKS - {"p"})
            for depth in range(len(self._open) - 1, 0, -1):
                name = self._open[depth][0]
                if name == "p" or name == tag and tag in _SAME_CLOSE:
                    self._close(depth)
                    break
                if name in stops:
                    break
        if tag in _VOID:
            return
        node = self._open[-1][1]
        if tag in _BLOCKS:
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
            self.parent.append(node)
            self.words.append((tag, *named.replace("-", " ").replace("_", " ").split()))
            for column in (self.links, self.chars, self.inner):
                column.append(0)
            node = len(self.parent) - 1
        self._open.append((tag, node))
        self._count(tag, 1)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                self._close(depth)
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        if not self._inside["silent"]:
            self._run.append(data)
            node, size = self._open[-1][1], len(data.strip())
            self.chars[node] += size
            self.links[node] += size if self._inside["link"] else 0

    def features(self) -> np.ndarray:
        """One row per element; a parent always comes before its children."""
        n, parent = len(self.parent), self.parent
        chars, links, inner = list(self.chars), list(self.links), [1] * n
        for k in range(n - 1, 0, -1):
            chars[parent[k]] += chars[k]
            links[parent[k]] += links[k]
            inner[parent[k]] += inner[k]
        depth, place, children = [0] * n, [0] * n, [0] * n
        for k in range(1, n):
            depth[k] = depth[parent[k]] + 1
            place[k] = children[parent[k]]
            children[parent[k]] += 1
        out = np.zeros((n, 8 + len(_HINTS)), dtype=np.float32)
        for k in range(n):
            up = max(parent[k], 0)
            around = max(1, chars[up])
            out[k, :8] = (
                log1p(chars[k]), links[k] / max(1, chars[k]), log1p(chars[k] / inner[k]), depth[k],
                place[k] / max(1, children[up]), children[up], children[k], chars[k] / around,
            )
            for word in self.words[k]:
                if word in _HINT_PLACE:
                    out[k, 8 + _HINT_PLACE[word]] = 1
        return out


_PAGES = 256
_HINT_PLACE = {word: k for k, word in enumerate(_HINTS)}


class BoostedTrees:
    """Gradient-boosted regression trees for a 0/1 label, on binned features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 4, rate: float = 0.3):
        self.rate, self.trees = rate, []
        cuts = [np.unique(np.quantile(column, np.linspace(0.03, 0.97, 24))) for column in x.T]
        bins = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)], axis=1)
        total = np.zeros(len(y))
        for _ in range(rounds):
            chance = 1 / (1 + np.exp(-total))
            tree: dict[int, tuple[int, float]] = {}
            leaf = np.ones(len(y), dtype=np.int64)
            for node in range(1, 1 << depth):
                rows = np.flatnonzero(leaf == node)
                if len(rows) >= 20 and (split := self._split(bins[rows], (y - chance)[rows], (chance * (1 - chance))[rows])):
                    feature, at = split
                    tree[node] = feature, float(cuts[feature][at])
                    leaf[rows] = 2 * node + (bins[rows, feature] > at)
            pull, weight = np.bincount(leaf, y - chance, 2 << depth), np.bincount(leaf, chance * (1 - chance), 2 << depth)
            self.trees.append((tree, pull / (weight + 1)))
            total += rate * self.trees[-1][1][leaf]

    @staticmethod
    def _split(bins: np.ndarray, pull: np.ndarray, weight: np.ndarray) -> tuple[int, int] | None:
        features, width = bins.shape[1], 32
        place = (bins + width * np.arange(features)).ravel()
        left, mass = (
            np.cumsum(np.bincount(place, np.repeat(v, features), width * features).reshape(features, width), axis=1) for v in (pull, weight)
        )
        whole, heavy = pull.sum(), weight.sum()
        gain = left**2 / (mass + 1) + (whole - left) ** 2 / (heavy - mass + 1) - whole**2 / (heavy + 1)
        feature, at = np.unravel_index(gain.argmax(), gain.shape)
        return (int(feature), int(at)) if gain[feature, at] > 1e-3 and mass[feature, at] < heavy - 1e-9 else None

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for tree, values in self.trees:
            leaf = np.ones(len(x), dtype=np.int64)
            for node, (feature, cut) in tree.items():
                rows = leaf == node
                leaf[rows] = 2 * node + (x[rows, feature] > cut)
            total += self.rate * values[leaf]
        return 1 / (1 + np.exp(-total))


def composed_page(rng: np.random.Generator) -> str:
    """A random page; texts of its article start with ``+``, all others with ``-``.

    Some pages have texts of a few letters only, and some are a fragment without head and body.
    """
    letters = "".join(rng.choice(list("aeinorst"), 500))
    tiny = rng.random() < 0.15

    def text(sign: str, most: int) -> str:
        count = 1 if tiny else rng.integers(1, most)
        starts, sizes = rng.integers(0, 490, count), rng.integers(0, 4, count) if tiny else rng.integers(2, 9, count)
        return sign + " ".join(letters[a : a + n] for a, n in zip(starts.tolist(), sizes.tolist()))

    def links(count: int) -> str:
        return "".join(f"<li><a href='/'>{text('-', 3)}</a></li>" for _ in range(count))

    def other(kind: str) -> str:
        long = int(rng.choice([6, 20, 60]))
        if rng.random() < 0.25:
            inner = text("-", long)
        elif kind in ("nav", "menu", "breadcrumb", "related", "share"):
            inner = f"<ul>{links(rng.integers(2, 9))}</ul>"
        elif kind in ("form", "login", "subscribe", "newsletter"):
            inner = f"<form><p>{text('-', long)}</p><input><button>{text('-', 3)}</button></form>"
        elif kind in ("comments", "comment"):
            inner = "".join(f"<div class='comment'><p>{text('-', long)}</p></div>" for _ in range(rng.integers(1, 6)))
        else:
            inner = text("-", long) if rng.random() < 0.5 else f"<p>{text('-', long)}</p>"
        if kind in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.7:
            return f"<{kind}>{inner}</{kind}>"
        return f"<{rng.choice(['div', 'section', 'aside'])} {rng.choice(['class', 'id'])}='{kind}'>{inner}</div></section></aside>"

    kinds = "nav menu header footer aside sidebar ad advert banner promo cookie notice consent form login subscribe"
    kinds = (kinds + " newsletter related share breadcrumb comments comment widget copyright").split()
    body = [f"<h1>{text('+', 12)}</h1>"]
    for _ in range(rng.integers(1, 12)):
        shape = rng.choice(["<p>{}</p>", "<p>{}</p>", "<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>"])
        body.append(shape.format(text("+", int(rng.choice([8, 40, 150])))))
        if rng.random() < 0.1:
            body.append(other(str(rng.choice(kinds))))
    name = rng.choice(["article", "main", "div class='content'", "div id='main'", "div class='post'", "section class='entry text'"])
    main = f"<{name}>{''.join(body)}</{name.split()[0]}>"
    parts = [other(str(k)) for k in rng.choice(kinds, rng.integers(1, 8))]
    parts.insert(int(rng.integers(0, len(parts) + 1)), main)
    if rng.random() < 0.2:
        return "".join(parts)
    return f"<html><head><title>{text('-', 9)}</title></head><body>{''.join(parts)}</body></html>"


@lru_cache(maxsize=1)
def trained_trees(pages: int = 500, seed: int = 9) -> BoostedTrees:
    """Trees fitted on ``pages`` composed pages; an element is positive if article text is in it."""
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    for _ in range(pages):
        page = Page(composed_page(rng))
        held = np.zeros(len(page.parent), dtype=np.int64)
        for node, text in page.blocks:
            while text.startswith("+") and node >= 0:
                held[node] = 1
                node = page.parent[node]
        rows.append(page.features())
        labels.append(held)
    return BoostedTrees(np.concatenate(rows), np.concatenate(labels))


def main_texts(htmls: Iterable[str | None], trees: BoostedTrees) -> Iterator[str]:
    """For each page the blocks that stand in accepted elements only, one per line.

    The elements of ``_PAGES`` pages are scored at once.
    """
    for pack in batched(htmls, _PAGES):
        pages = [Page(html or "") for html in pack]
        scores = trees.scores(np.concatenate([page.features() for page in pages]))
        at = 0
        for page in pages:
            accepted = (scores[at : at + len(page.parent)] >= 0.5).tolist()
            at += len(accepted)
            accepted[0] = True
            for node in range(1, len(accepted)):
                accepted[node] &= accepted[page.parent[node]]
            yield "\n".join(text for node, text in page.blocks if accepted[node])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    ``text`` is the article without menus, headers, footers, notices, adverts, forms and comments.
    It is empty for a null or empty page and where nothing is found.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained_trees())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(main_texts((html.as_py() for html in batch.column(2)), shared.value), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    found = rows.mapInArrow(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def main_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
