"""The main text of web pages by a tree-structured graphical model.

Every block element of a page and every run of text between blocks is a node that is main or not.
A node's own evidence is the words in its class, id and role, and for text its length and share of
link text. Potentials between parent and child say how often a child with that tag is main below a
parent that is, and below one that is not. One pass
of sum-product messages up the tree and one down give each node's marginal probability, so a short
line counts as main in the middle of an article and not in a menu. Evidence and potentials are
counted on labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.labelled_pages import pages
from ledgerline.llm.rows import named

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: What a start tag of these ends if it is still open, up to the nearest of the second set.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}
ENDS = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in ENDS.items()}
#: Elements whose content is no markup; without an end tag they run to the page's end.
RAW = "script|style|title|textarea|iframe"
#: Other elements without readable text; without an end tag only their start tag is left out.
SKIPPED = frozenset("template noscript object svg select button canvas annotation annotation-xml".split())
#: Those of them that can't hold one of their own kind.
FLAT = frozenset("noscript select button".split())
#: A value in quotes may hold any character. A tag or comment that the page breaks off ends with the page.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
PART = re.compile(r"[a-z]+")


@dataclass
class Node:
    parent: int
    tag: str
    evidence: list[str]
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    main: bool = False


def skipped(tokens: list[re.Match]) -> dict[int, int]:
    """Where each element without readable text starts and ends."""
    opened, found = {tag: [] for tag in SKIPPED}, {}
    for match in tokens:
        tag = (match[3] or "").lower()
        if tag not in SKIPPED or (tag == "svg" and match[4].endswith("/")):
            continue
        if not match[2]:
            if tag in FLAT:
                opened[tag].clear()
            opened[tag].append(match.start())
        elif opened[tag]:
            found[opened[tag].pop()] = match.end()
    return found


def tree(page: str) -> list[Node]:
    """A page's nodes in document order, parents first; a node of text has the tag ``#text``."""
    nodes, path, links, text = [Node(-1, "#page", [])], [0], 0, None
    opened = defaultdict(list)  # where in the path the open elements of each tag stand
    at = 0

    def nearest(tags: Iterable[str]) -> int:
        return max((opened[t][-1] for t in tags if opened[t]), default=0)

    def close(depth: int) -> None:
        while len(path) > depth:
            opened[nodes[path.pop()].tag].pop()

    def write(raw: str) -> None:
        nonlocal text
        if text is None and raw.isspace():
            return
        if text is None:
            text = len(nodes)
            nodes.append(Node(path[-1], "#text", [], main=nodes[path[-1]].main))
        nodes[text].parts.append(raw)
        nodes[text].link_chars += len(raw) if links else 0

    tokens = list(TOKEN.finditer(page))
    without = skipped(tokens)
    for match in tokens:
        if match.start() < at:
            continue
        if match.start() > at:
            write(html.unescape(page[at : match.start()]))
        at = without.get(match.start(), match.end())
        if at > match.end():
            continue
        tag = (match[3] or "").lower()
        if tag == "a":
            links = 0 if match[2] else 1
        elif tag == "br":
            write(" ")
        elif tag in BLOCKS:
            text = None
            if match[2]:
                if depth := nearest([tag]):
                    close(depth)
                continue
            if nodes[path[-1]].tag == "p":  # a paragraph ends where any block begins
                close(len(path) - 1)
            ended, within = ENDS.get(tag, ((), ()))
            if (depth := nearest(ended)) > nearest(within):
                close(depth)
            words = {w for m in NAMES.finditer(match[4]) for w in PART.findall((m[1] or m[2] or m[3] or "").lower())} if "=" in match[4] else ()
            nodes.append(Node(path[-1], tag, sorted(words), main="data-main" in match[4] or (nodes[path[-1]].main and "data-other" not in match[4])))
            if tag != "hr":
                opened[tag].append(len(path))
                path.append(len(nodes) - 1)
    if at < len(page):
        write(html.unescape(page[at:]))
    return nodes


def block_text(node: Node) -> str:
    return " ".join("".join(node.parts).split())


def evidence(node: Node, text: str) -> list[str]:
    """What the model sees of a node."""
    if node.tag != "#text":
        return node.evidence
    share = node.link_chars / max(1, sum(map(len, node.parts)))
    return [f"#length {min(4, len(text) // 60)}", f"#links {round(share * 2)}"]


@dataclass
class Model:
    """Log ratios of evidence for main text, and by tag the chance of main below a parent that is not (0) or is (1).

    The chances under "" are those of tags that no labelled page has.
    """

    ratios: dict[str, float]
    below: dict[str, tuple[float, float]]

    def marginals(self, nodes: list[Node], texts: list[str]) -> list[float]:
        """Each node's probability of being main, by messages up to the root and down again."""
        count = len(nodes)
        rises = [self.below.get(n.tag) or self.below[""] for n in nodes]
        own = [np.exp(min(30.0, max(-30.0, sum(self.ratios.get(e, 0.0) for e in evidence(n, t))))) for n, t in zip(nodes, texts, strict=True)]
        held = [(1 / (1 + x), x / (1 + x)) for x in own]  # evidence at and below a node, for not main and main
        sent = [(1.0, 1.0)] * count
        for i in range(count - 1, 0, -1):
            (no, yes), (rise0, rise1) = held[i], rises[i]
            up = ((1 - rise0) * no + rise0 * yes, (1 - rise1) * no + rise1 * yes)
            total = up[0] + up[1]
            sent[i] = (up[0] / total, up[1] / total)
            parent = nodes[i].parent
            no, yes = held[parent][0] * sent[i][0], held[parent][1] * sent[i][1]
            held[parent] = (no / (no + yes), yes / (no + yes))
        found = [(1.0, 0.0)] * count  # the page around everything is not main
        for i in range(1, count):
            (no, yes), (rise0, rise1) = found[nodes[i].parent], rises[i]
            no, yes = no / sent[i][0], yes / sent[i][1]
            no, yes = (no * (1 - rise0) + yes * (1 - rise1)) * held[i][0], (no * rise0 + yes * rise1) * held[i][1]
            found[i] = (no / (no + yes), yes / (no + yes))
        return [yes for _, yes in found]


def train(labelled: list[str]) -> Model:
    """Count evidence and potentials on pages whose main elements carry ``data-main``."""
    seen, kinds, steps = (Counter(), Counter()), Counter(), Counter()
    for page in labelled:
        nodes = tree(page)
        for node in nodes[1:]:
            seen[node.main].update(evidence(node, block_text(node)))
            kinds[node.main, node.tag == "#text"] += 1
            for tag in ("", node.tag):
                steps[tag, nodes[node.parent].main, node.main] += 1
    ratios = {}
    for item in sorted(set(seen[0]) | set(seen[1])):
        text = item.startswith("#")
        ratios[item] = float(np.log((seen[1][item] + 0.5) / (kinds[True, text] + 1)) - np.log((seen[0][item] + 0.5) / (kinds[False, text] + 1)))
    usual = [(steps["", parent, True] + 0.1) / (steps["", parent, True] + steps["", parent, False] + 0.2) for parent in (False, True)]
    below = {
        tag: tuple((steps[tag, parent, True] + usual[parent]) / (steps[tag, parent, True] + steps[tag, parent, False] + 1) for parent in (False, True))
        for tag in sorted({tag for tag, _, _ in steps})
    }
    return Model(ratios, below)


def extract(page: str, model: Model) -> str:
    """The main text of a page: its main blocks in page order, one to a line."""
    nodes = tree(page)
    texts = [block_text(n) if n.tag == "#text" else "" for n in nodes]
    return "\n".join(t for t, p in zip(texts, model.marginals(nodes, texts), strict=True) if t and p >= 0.5)


def main_text(web_pages: DataFrame, model: Model | None = None) -> DataFrame:
    """Every row of ``web_pages`` without its html, as ``document``, and its main ``text``.

    A null or empty page, or one without main text, has an empty text. Repeated rows give the same
    text; an empty table gives an empty table.
    """
    model = model or train(pages())

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page or "", model) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(texts, pa.string())], ["document", "text"])

    rows = web_pages.select(F.struct(*(named(c).alias(c) for c in web_pages.columns if c != "html")).alias("document"), "html")
    return rows.mapInArrow(extracted, rows.select("document", F.lit("").alias("text")).schema)
