"""Main text of web pages, by a graphical model over the page's tree.

Every block element and every run of text between blocks is a node with a hidden
state: whether it holds main text. Potentials of a node come from its tag, the
words of its class, id and role, and its links; potentials of parent and child tie
their states. The tree has no loops, so one pass of sum-product messages upward and
one downward give each node's exact marginal. The weights are fitted to labelled
pages by the same messages.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import lru_cache
from html.parser import HTMLParser
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcomp.llm.texts import map_texts

#: Elements that start a block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split())
#: Elements whose content is never text of the page.
SILENT = frozenset(
    "annotation annotation-xml audio button canvas datalist iframe noframes noscript object script select style svg template textarea "
    "title video".split())
#: Of these, the ones that the end of a block around them ends too.
LOOSE = frozenset("audio button canvas datalist noscript select video".split())
#: Elements in which, as in XML, a slash ends any start tag.
FOREIGN = frozenset(("math", "svg"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when one of these starts beside them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "p": BLOCKS,
            "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}}
#: Elements that an end tag or the start of a neighbour doesn't reach across.
FENCES = frozenset("html body table td th ul ol dl div article section main aside form blockquote".split())

#: Elements open at once. What opens beyond that takes the last one's place, as in browsers, so a
#: page takes time in proportion to its length.
MOST_OPEN = 512

#: Elements that say nothing of the place where they stand.
PLAIN = frozenset("page html body text p br ul ol li dl dt dd table tbody thead tr td th h2 h3 h4 h5 h6 div".split())

_UNFINISHED = re.compile("<[a-zA-Z/!?]")
_NAMED = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page(HTMLParser):
    """The nodes of a page in order, each with its ``parents`` entry, features and text.

    Text that stands between two blocks is a leaf; elements inside it, such as
    links and bold type, are part of it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.names, self.words, self.texts, self.marks = [-1], ["page"], [()], [None], [None]
        self.open: list[tuple[str, int]] = [("page", 0)]  # tag, node; inline elements have their block's node
        self.leaf, self.silent, self.links = None, [], 0
        self.within: list[str] = []  # blocks that opened inside silent elements
        self.linked: dict[int, int] = defaultdict(int)
        self.feed(html)
        if _UNFINISHED.match(self.rawdata):
            self.rawdata = ""  # a comment or tag that the page's end cuts off
        self.close()

    def _node(self, name: str, words: Sequence[str] = (), text: list | None = None, mark: str | None = None) -> int:
        self.parents.append(self.open[-1][1])
        for column, value in ((self.names, name), (self.words, words), (self.texts, text), (self.marks, mark)):
            column.append(value)
        return len(self.parents) - 1

    def _pop(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.links -= tag == "a"
            if tag in BLOCKS:
                self.leaf = None
        del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        if self.silent or tag in SILENT:
            if tag in SILENT:
                self.silent.append(tag)
            elif tag in BLOCKS and tag != "hr":
                self.within.append(tag)
            return
        if len(self.open) >= MOST_OPEN and tag not in VOID:
            self._pop(MOST_OPEN - 1)
        if tag in BLOCKS:
            for depth in range(len(self.open) - 1, 0, -1):
                above = self.open[depth][0]
                if tag in ENDED_BY.get(above, ()):
                    self._pop(depth)
                    if above in ("p", "li", "dt", "dd"):
                        break
                elif above in FENCES:
                    break
            self.leaf = None
            if tag != "hr":
                named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
                mark = dict(attrs).get("data-main")
                self.open.append((tag, self._node(tag, tuple(w.lower() for w in _NAMED.findall(named)), mark=mark)))
        elif tag == "br":
            self.handle_data(" ")
        elif tag not in VOID:
            self.links += tag == "a"
            self.open.append((tag, self.open[-1][1]))

    def handle_startendtag(self, tag, attrs):
        # The slash ends drawings, formulas and what stands in them; elsewhere it means nothing.
        inside = FOREIGN.intersection(self.silent) or any(above in FOREIGN for above, _ in self.open)
        if tag not in FOREIGN and (tag in VOID or not inside):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.silent:
            if tag in self.silent:
                del self.silent[self.silent.index(tag):]
            elif tag in self.within:
                del self.within[self.within.index(tag):]
            elif tag in FENCES and LOOSE.issuperset(self.silent) and any(above == tag for above, _ in self.open):
                self.silent.clear()
            if not self.silent:
                self.within.clear()
            if self.silent or tag not in FENCES:
                return
        for depth in range(len(self.open) - 1, 0, -1):
            above = self.open[depth][0]
            if above == tag:
                return self._pop(depth)
            if above in BLOCKS and (tag not in BLOCKS or tag not in FENCES and above in FENCES):
                return

    def handle_data(self, data):
        if self.silent:
            return
        if self.leaf is None:
            if data.isspace():
                return
            self.leaf = self._node("text", text=[])
        self.texts[self.leaf].append(data)
        if self.links:
            self.linked[self.leaf] += len(data)

    def kinds(self) -> list[tuple[str, tuple[str, ...], bool]]:
        """What is known of each node: tag, words of its names, and whether its text is mostly links."""
        n = len(self.parents)
        size, linked = [0] * n, [0] * n
        for k in range(n - 1, 0, -1):
            if self.texts[k]:
                size[k], linked[k] = sum(map(len, self.texts[k])), self.linked.get(k, 0)
            size[self.parents[k]] += size[k]
            linked[self.parents[k]] += linked[k]
        return [(self.names[k], self.words[k], 5 * linked[k] > 4 * size[k]) for k in range(n)]


def features(name: str, words: tuple[str, ...], links: bool) -> tuple[str, ...]:
    """The features of one kind of node."""
    found = {"any"} if name in PLAIN else {"any", f"tag {name}"}
    if links:
        found.add("links")
    for word in words:
        # Longer names often start with a known word: "commentlist", "footerarea".
        found |= {f"word {word.removesuffix('s')}", f"start {word[:5]}"}
    return tuple(sorted(found))


#: Parents with potentials of their own towards their children.
_TIE = {"article": 1, "main": 1}


class Model:
    """Weights of the node features, and log-potentials of parent and child states."""

    def __init__(self):
        self.weights: dict[str, float] = defaultdict(float)
        self.ties = [[[0.0, 0.0], [0.0, 0.0]] for _ in range(2)]  # by parent, its state, the child's
        self.known: dict[tuple, float] = {}  # sums of weights by kind of node

    def weight(self, kind: tuple) -> float:
        if kind not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[kind] = sum(self.weights.get(f, 0.0) for f in features(*kind))
        return self.known[kind]

    def beliefs(self, parents: Sequence[int], kinds: Sequence[tuple]) -> tuple[list[float], list[float], list[float]]:
        """Log-odds of every node's marginal; of what it and the nodes below it say;
        and of what its parent hears from all others."""
        n = len(parents)
        own = [self.weight(kind) for kind in kinds]
        ties = [[math.exp(t) for row in tie for t in row] for tie in self.ties]
        tied = [ties[_TIE.get(kinds[p][0], 0)] for p in parents]
        up = [0.0] * n
        for k in range(n - 1, 0, -1):
            t00, t01, t10, t11 = tied[k]
            odds = math.exp(max(-30.0, min(30.0, own[k])))
            up[k] = math.log((t10 + t11 * odds) / (t00 + t01 * odds))
            own[parents[k]] += up[k]
        whole, rest = own[:], [0.0] * n
        for k in range(1, n):
            t00, t01, t10, t11 = tied[k]
            rest[k] = max(-30.0, min(30.0, whole[parents[k]] - up[k]))
            odds = math.exp(rest[k])
            whole[k] = own[k] + math.log((t01 + t11 * odds) / (t00 + t10 * odds))
        return whole, own, rest


def _states(page: Page) -> list[int]:
    """The labelled state of each node: 1 if main text stands in or below it."""
    state, main = [0] * len(page.parents), [False] * len(page.parents)
    for k in range(1, len(state)):
        mark = page.marks[k]
        main[k] = main[page.parents[k]] if mark is None else mark == "1"
        state[k] = int(main[k] and page.texts[k] is not None)
    for k in range(len(state) - 1, 0, -1):
        state[page.parents[k]] |= state[k]
    return state


def fit(pages: Iterable[str], rounds: int = 300, rate: float = 0.3, shrink: float = 0.003) -> Model:
    """A model fitted to pages whose main text is marked by ``data-main`` attributes,
    by gradient ascent on the likelihood of the labelled states."""
    read = [(p.parents, p.kinds(), _states(p)) for p in map(Page, pages)]
    named = {kind: features(*kind) for _, kinds, _ in read for kind in kinds}
    model, seen = Model(), defaultdict(lambda: 1e-8)
    for _ in range(rounds):
        slope: dict = defaultdict(float)
        model.known.clear()
        for parents, kinds, state in read:
            whole, own, rest = model.beliefs(parents, kinds)
            for k, y in enumerate(state):
                off = y - 1 / (1 + math.exp(-max(-30.0, min(30.0, whole[k]))))
                for f in named[kinds[k]]:
                    slope[f] += off
                if k:
                    at = _TIE.get(kinds[parents[k]][0], 0)
                    below = max(-30.0, min(30.0, own[k]))
                    joint = [math.exp(model.ties[at][a][b] + a * rest[k] + b * below) for a in (0, 1) for b in (0, 1)]
                    total = sum(joint)
                    for a in (0, 1):
                        for b in (0, 1):
                            slope[at, a, b] += ((state[parents[k]], y) == (a, b)) - joint[2 * a + b] / total
        for f, g in slope.items():
            at = model.weights[f] if isinstance(f, str) else model.ties[f[0]][f[1]][f[2]]
            g -= shrink * len(read) * at
            seen[f] += g * g
            at += rate * g / math.sqrt(seen[f])
            if isinstance(f, str):
                model.weights[f] = at
            else:
                model.ties[f[0]][f[1]][f[2]] = at
    model.known.clear()
    return model


def labelled_pages() -> list[str]:
    """The labelled pages that come with the library."""
    text = resources.files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8")
    return [f"<!doctype html>{page}" for page in text.split("<!doctype html>")[1:]]


@lru_cache(1)
def default_model() -> Model:
    return fit(labelled_pages())


def main_text(html: str | None, model: Model) -> str:
    """The blocks of main text, in page order, joined by newlines."""
    page = Page(html or "")
    whole, _, _ = model.beliefs(page.parents, page.kinds())
    blocks = (" ".join("".join(t).split()) for t, odds in zip(page.texts, whole) if t and odds > 0)
    return "\n".join(filter(None, blocks))


def extract_text(pages: DataFrame, *, keep: Sequence[str] = ("page_id", "url"), html: str = "html",
                 model: Model | None = None) -> DataFrame:
    """``keep..., text, n_chars`` for every row of ``pages``: its main text and that text's length.

    Character references are decoded, and white space inside a block becomes one
    space. NULL and empty pages, and pages without main text, have an empty text.
    Repeated rows each give a row. ``model`` defaults to one fitted to the
    library's own labelled pages.
    """
    model = model or default_model()
    return map_texts(pages, keep, html, "text string", lambda: lambda texts: [[main_text(t, model) for t in texts]]) \
        .withColumn("n_chars", F.char_length("text").cast("bigint"))
