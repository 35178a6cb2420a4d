"""Main text of web pages: a linear-chain conditional random field over the DOM's leaf blocks."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.page_layouts import labelled_pages

#: Labelled pages the model is fitted on.
FIT_PAGES = 800

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is no text of the page.
_HIDDEN = frozenset(
    "head title script style noscript template textarea select option button iframe object svg"
    " canvas audio video".split()
)
#: Of these, elements whose content is not markup.
_RAW = frozenset("script style title textarea iframe".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark"
    " picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr"
    # Formulas are part of their sentence.
    " math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot"
    " mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a start tag of the same group closes.
_CLOSED_BY_NEXT = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"},
}


@dataclass
class Block:
    """A leaf block: the text between two block elements' tags, with its ancestors' names."""

    text: str
    linked: int
    ancestors: tuple[tuple[str, tuple[str, ...]], ...]


def leaf_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, as a browser would nest them, unclosed tags included."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    hidden, links, linked, at = 0, 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, linked, tuple(stack)))
        parts.clear()
        linked = 0

    def text_until(end: int) -> None:
        nonlocal linked
        if end > at and not hidden:
            parts.append(page[at:end])
            linked += (end - at) * bool(links)

    def pop(place: int) -> None:
        nonlocal hidden
        hidden -= sum(tag in _HIDDEN for tag, _ in stack[place:])
        del stack[place:]

    def end_of(tag: str) -> int:
        close = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
        return close.start() if close else len(page)

    while found := _MARKUP.search(page, at):
        text_until(found.start())
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag.startswith("annotation"):  # a formula's source text, which no browser shows
            if not found["end"]:
                at = end_of(tag)
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if found["end"] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        flush()
        links = 0
        if found["end"]:
            open_tags = [t for t, _ in stack]
            if tag in open_tags:
                pop(len(stack) - 1 - open_tags[::-1].index(tag))
            continue
        if stack and stack[-1][0] == "p":
            pop(len(stack) - 1)
        if stack and stack[-1][0] in _CLOSED_BY_NEXT.get(tag, ()):
            pop(len(stack) - 1)
        if tag == "body":
            pop(next((i for i, (t, _) in enumerate(stack) if t == "head"), len(stack)))
        if tag in _VOID or found["attributes"].endswith("/") and tag == "svg":
            continue
        if tag in _RAW:
            at = end_of(tag)
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(found["attributes"]))
        stack.append((tag, tuple(part.lower() for part in _NAME_PARTS.findall(names))))
        hidden += tag in _HIDDEN
    text_until(len(page))
    flush()
    return blocks


def block_features(blocks: list[Block]) -> list[list[str]]:
    """What the model sees of each block: names and elements around it, and its text's shape."""
    out = []
    for block in blocks:
        text, features = block.text, ["any"]
        for tag, names in block.ancestors:
            features.append(f"in {tag}")
            features += [f"named {name}" for name in names]
        features.append(f"element {block.ancestors[-1][0] if block.ancestors else ''}")
        features.append(f"length {len(text).bit_length()}")
        features.append(f"links {min(4, 5 * block.linked // max(len(text), 1))}")
        features.append(f"sentence {text[-1] in '.!?'}")
        if "©" in text:
            features.append("copyright")
        out.append(list(dict.fromkeys(features)))
    return out


@dataclass
class ChainModel:
    """A two-label chain: weights of features for the label "text", and of neighbouring labels."""

    weights: dict[str, float]
    moves: list[list[float]]

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of all blocks together (Viterbi)."""
        other, text, steps = 0.0, 0.0, []
        (oo, ot), (to, tt) = self.moves
        for k, features in enumerate(block_features(blocks)):
            score = sum(self.weights.get(f, 0.0) for f in features)
            if k:
                from_text = (text + to > other + oo, text + tt > other + ot)
                steps.append(from_text)
                other, text = max(text + to, other + oo), max(text + tt, other + ot)
            text += score
        label, out = text > other, []
        for step in reversed(steps):
            out.append(label)
            label = step[label]
        return [*([label] if blocks else []), *reversed(out)]


def fitted_model(
    pages: Iterable[tuple[str, list[bool]]], steps: int = 100, penalty: float = 1e-4
) -> ChainModel:
    """Fit the chain to labelled pages by gradient ascent on the labels' likelihood."""
    features: dict[str, int] = {}
    rows, targets = [], []
    for page, labels in pages:
        found = block_features(leaf_blocks(page))
        if len(found) != len(labels):
            raise ValueError(f"{len(labels)} labels for {len(found)} blocks")
        rows.append([[features.setdefault(f, len(features)) for f in own] for own in found])
        targets.append(labels)
    n, longest = len(rows), max(map(len, rows))
    inside = np.array([[t < len(r) for t in range(longest)] for r in rows])
    truth = np.array([[int(t < len(y) and y[t]) for t in range(longest)] for y in targets])
    place = [(i * longest + t, f) for i, r in enumerate(rows) for t, own in enumerate(r) for f in own]
    cell, feature = np.array(place).T
    weights, moves = np.zeros(len(features)), np.zeros((2, 2))
    pair = inside[:, 1:]
    seen_moves = np.array(
        [[(pair & (truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)]
    )
    memory = [np.zeros(len(features) + 4), np.zeros(len(features) + 4)]
    for step in range(1, steps + 1):
        scores = np.bincount(cell, weights[feature], n * longest).reshape(n, longest)
        marginal, moved = _expected(scores, moves, inside)
        gap = np.where(inside, truth - marginal, 0.0).ravel()
        slope = np.append(
            np.bincount(feature, gap[cell], len(features)), (seen_moves - moved).ravel()
        )
        slope = slope / n - penalty * np.append(weights, moves.ravel())
        memory[0] = 0.9 * memory[0] + 0.1 * slope
        memory[1] = 0.99 * memory[1] + 0.01 * slope**2
        change = memory[0] / (1 - 0.9**step) / (np.sqrt(memory[1] / (1 - 0.99**step)) + 1e-9)
        weights += 0.1 * change[:-4]
        moves += 0.1 * change[-4:].reshape(2, 2)
    named = dict(zip(features, weights.tolist(), strict=True))
    return ChainModel(named, moves.tolist())


def _expected(
    scores: np.ndarray, moves: np.ndarray, inside: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "text" for each block, and expected moves (forward-backward)."""
    n, longest = scores.shape
    emit = np.stack([np.zeros_like(scores), scores], axis=2)
    ahead, behind = emit.copy(), np.zeros_like(emit)
    for t in range(1, longest):
        before = ahead[:, t - 1, :, None] + moves
        ahead[:, t] += np.logaddexp(before[:, 0], before[:, 1])
    for t in range(longest - 2, -1, -1):
        nxt = moves + (emit[:, t + 1] + behind[:, t + 1])[:, None, :]
        behind[:, t] = np.where(
            inside[:, t + 1, None], np.logaddexp(nxt[:, :, 0], nxt[:, :, 1]), 0.0
        )
    both = ahead + behind
    total = np.logaddexp(both[:, :, 0], both[:, :, 1])
    moved = (
        ahead[:, :-1, :, None]
        + moves
        + (emit[:, 1:] + behind[:, 1:])[:, :, None, :]
        - total[:, :1, None, None]
    )
    moved = np.exp(np.where(inside[:, 1:, None, None], moved, -np.inf)).sum(axis=(0, 1))
    return np.exp(both[:, :, 1] - total), moved


def main_text(page: str | None, model: ChainModel) -> str:
    """The blocks that the model takes as article text, joined by empty lines."""
    blocks = leaf_blocks(page or "")
    kept = zip(blocks, model.labels(blocks), strict=True)
    return "\n\n".join(block.text for block, is_text in kept if is_text)


def extracted_pages(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of each page: the main text of its whole ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    left out.  White space inside a block becomes one blank, character references are decoded, and
    blocks are joined in page order by an empty line.  A page without text, or with null html, has
    the text "".  Each row returns a row.  Without a ``model``, one is fitted to the labelled
    layouts of ``page_layouts``.
    """
    model = model or fitted_model(labelled_pages(FIT_PAGES))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), model) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["page_id"],
                    batch["url"],
                    pa.array(texts, pa.string()),
                    pa.array([len(t) for t in texts], pa.int64()),
                ],
                ["page_id", "url", "text", "n_chars"],
            )

    lean = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return lean.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
