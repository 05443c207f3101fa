"""Main text of web pages by a linear-chain conditional random field over their blocks.

A page is cut into leaf blocks: text between the borders of block elements.  Each block
has features of its ancestors (their names, classes and ids, and what these say about
their role) and of its text (length, share of links, closing punctuation ...).  The model
scores labelling each block as article or not, with weights for neighbouring labels, and
Viterbi decoding finds the best labelling of the whole page.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcount.llm.columns import add_columns

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text.
UNSEEN = frozenset("head script style template noscript title textarea select option svg math object iframe canvas".split())

#: What may stand in a head.  Anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("html head base link meta title noscript noframes style script template".split())

#: Other end tags that may be left out: each element here ends the open ones in the second column, but none around those in the third.
_ENDS = (
    ("li", "li", "ul ol menu"),
    ("dt dd", "dt dd", "dl"),
    ("td th", "td th", "tr table"),
    ("tr", "tr td th", "table"),
    ("thead tbody tfoot", "thead tbody tfoot tr td th caption colgroup", "table"),
    ("option optgroup", "option", "select datalist"),
    ("""address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header
        hgroup hr main menu nav ol p pre search section table ul""", "p", "td th caption button object"),
)
ENDS = {tag: (frozenset(ended.split()), frozenset(around.split())) for tags, ended, around in _ENDS for tag in tags.split()}

#: What names of elements, classes, ids and roles say about the content.
ROLES = {
    "main": "article main content post entry story body text articlebody",
    "aside": """nav menu navbar navigation breadcrumb breadcrumbs aside sidebar related widget footer header masthead banner
        comment comments reply disqus ad ads advert advertisement sponsored promo cookie consent notice alert popup modal
        form login signup subscribe newsletter search share social contentinfo complementary copyright pagination toolbar""",
}
_ROLE = {name: role for role, names in ROLES.items() for name in names.split()}

FEATURES = 1 << 14

#: Pages the model is trained on, picked by hash.
SAMPLE = 1500


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.path: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[tuple[str, int, tuple]] = []  # text, characters in links, path
        self.pieces: list[str] = []
        self.linked = self.unseen = 0

    def _border(self):
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((text, self.linked, tuple(x for x in self.path if x[0] not in INLINE)))
        self.pieces, self.linked = [], 0

    def _close(self, ended, around=frozenset()):
        """End the outermost open element among ``ended`` inside the nearest one of ``around``."""
        last = None
        for i in range(len(self.path) - 1, -1, -1):
            if self.path[i][0] in around:
                break
            if self.path[i][0] in ended:
                last = i
        if last is not None:
            self.unseen -= sum(x[0] in UNSEEN for x in self.path[last:])
            del self.path[last:]

    def handle_starttag(self, tag, attributes):
        if self.unseen and tag not in IN_HEAD:
            self._close(("head",))
        if tag in ("br", "hr"):
            self.pieces.append("\n")
        if tag not in INLINE and (tag not in VOID or tag == "hr"):
            self._border()
        if tag in ENDS:
            self._close(*ENDS[tag])
        if tag in VOID:
            return
        names = " ".join(v or "" for k, v in attributes if k in ("class", "id", "role", "itemprop"))
        self.path.append((tag, tuple(re.findall(r"[a-z]+", names.lower()))))
        self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag, attributes):
        if tag in VOID:
            self.handle_starttag(tag, attributes)
        elif tag not in INLINE:
            self._border()

    def handle_endtag(self, tag):
        open_ = next((i for i in range(len(self.path) - 1, -1, -1) if self.path[i][0] == tag), None)
        if tag not in INLINE:
            self._border()
        if open_ is not None:
            self.unseen -= sum(x[0] in UNSEEN for x in self.path[open_:])
            del self.path[open_:]

    def handle_data(self, data):
        if self.unseen and self.path[-1][0] == "head" and data.strip():
            self._close(("head",))
        if not self.unseen:
            self.pieces.append(data)
            if any(x[0] == "a" for x in self.path):
                self.linked += len(data.strip())


def leaf_blocks(html: str) -> list[tuple[str, int, tuple]]:
    """(text, characters in links, ancestors) of each block with text, in page order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._border()
    return parser.blocks


def _roles(path: tuple) -> list[str]:
    """Roles of the ancestors, outermost first; a header or footer of the article itself has none."""
    roles: list[str] = []
    for tag, names in path:
        own = [_ROLE[n] for n in (tag, *names) if n in _ROLE and n != "body"]
        if own and not (tag in ("header", "hgroup") and "main" in roles):
            roles.append("aside" if "aside" in own else "main")
    return roles


def _features(blocks: list[tuple[str, int, tuple]]) -> list[np.ndarray]:
    out = []
    for text, linked, path in blocks:
        roles = _roles(path)
        names = [f"in {tag}" for tag in {x[0] for x in path}] + [f"leaf {path[-1][0]}" if path else "leaf", f"role {roles[-1] if roles else None}"]
        names += [f"length {min(8, len(text).bit_length())}", f"links {4 * linked // max(1, len(text))}", f"stop {text[-1] in '.!?…。'}",
                  f"sign {'©' in text}", "any"]
        out.append(np.array([crc32(n.encode()) % FEATURES for n in names]))
    return out


def _sum(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(scores - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class BlockLabels:
    """The random field: a weight for each feature and label, and for each pair of neighbouring labels."""

    def __init__(self):
        self.weights = np.zeros((FEATURES, 2))
        self.weights[crc32(b"role main") % FEATURES, 1] = self.weights[crc32(b"role aside") % FEATURES, 0] = 1.0  # what to believe untrained
        self.steps = np.zeros((2, 2))

    def _scores(self, features: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[f].sum(axis=0) for f in features])

    def train(self, pages: list[tuple[list[np.ndarray], np.ndarray]], rounds: int = 4, rate: float = 0.1) -> BlockLabels:
        """Follow the gradient of each labelled page's log-likelihood."""
        for _ in range(rounds):
            for features, labels in pages:
                scores = self._scores(features)
                n = len(scores)
                ahead, back = np.zeros((n, 2)), np.zeros((n, 2))
                ahead[0] = scores[0]
                for i in range(1, n):
                    ahead[i] = scores[i] + _sum(ahead[i - 1][:, None] + self.steps, 0)
                for i in range(n - 2, -1, -1):
                    back[i] = _sum(self.steps + (scores[i + 1] + back[i + 1])[None], 1)
                total = _sum(ahead[-1], 0)
                error = np.eye(2)[labels] - np.exp(ahead + back - total)
                for f, e in zip(features, error):
                    self.weights[f] += rate * e
                for i in range(1, n):
                    chance = np.exp(ahead[i - 1][:, None] + self.steps + (scores[i] + back[i])[None] - total)
                    chance[labels[i - 1], labels[i]] -= 1
                    self.steps -= rate * chance
        return self

    def decode(self, features: list[np.ndarray]) -> np.ndarray:
        """The likeliest labels of all blocks together (Viterbi)."""
        if not features:
            return np.zeros(0, int)
        scores, came = self._scores(features), []
        best = scores[0]
        for own in scores[1:]:
            paths = best[:, None] + self.steps
            came.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + own
        labels = [int(best.argmax())]
        for step in reversed(came):
            labels.append(int(step[labels[-1]]))
        return np.array(labels[::-1])


def labelled_by_markup(html: str) -> tuple[list[np.ndarray], np.ndarray] | None:
    """Blocks of a page that marks its article by an article or main element, with labels; else None."""
    blocks = leaf_blocks(html)
    inside = np.array([any(tag in ("article", "main") for tag, _ in path) and _roles(path)[-1:] == ["main"] for _, _, path in blocks], int)
    return (_features(blocks), inside) if inside.any() else None


def train_on(pages: DataFrame, sample: int = SAMPLE) -> BlockLabels:
    """A model from up to ``sample`` pages (html) whose markup names the article."""
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select("html", F.xxhash64("html").alias("order"))
    last = marked.select("order").distinct().orderBy("order").limit(sample).agg(F.max("order")).first()[0]
    rows = marked.where(F.col("order") <= F.lit(last)).dropDuplicates(["order"]).orderBy("order").collect()
    return BlockLabels().train([x for r in rows if (x := labelled_by_markup(r.html))])


def main_text(html: str | None, model: BlockLabels) -> str:
    blocks = leaf_blocks(html or "")
    return " ".join(text for (text, _, _), label in zip(blocks, model.decode(_features(blocks))) if label)


def extract_text(pages: DataFrame, model: BlockLabels, drop: tuple[str, ...] = ()) -> DataFrame:
    """``pages`` with text: the article's blocks joined by spaces, empty for a page without any or a null one."""
    return add_columns(pages, "text string", lambda batch: [pa.array([main_text(h, model) for h in batch.column("html").to_pylist()], pa.string())], drop)
