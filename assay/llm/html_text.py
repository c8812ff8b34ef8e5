"""The main text of web pages, by a linear-chain conditional random field over their text blocks.

A page becomes a row of blocks: stretches of text between block-level tags, each with the tags, classes
and ids it stands in. The model scores each block's features and each pair of neighbouring labels, and
the best labelling of the whole page decides which blocks are its article.
"""

from __future__ import annotations

import functools
import html as references
import re
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from assay.llm.arrow_columns import with_arrow_columns
from assay.llm.labelled_pages import labelled_pages

TRAINING_PAGES, STEPS, STEP_SIZE, HELD_BACK = 600, 120, 0.1, 0.02

ATTRIBUTES = r"(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)"
#: Elements whose content is neither markup nor text of the page. It goes on to their end tag, or else to the end of the page.
RAW = "script|style|noscript|iframe|textarea"
#: A head has no rule of its own: all text that may stand in one is in a title or a raw element.
MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(?P<raw>{RAW})(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|title(?=[\s/>])[^>]*>.*?(?:</title\s*>|(?=</head\s*>)|\Z)"
    rf"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*){ATTRIBUTES}>|[!?/][^>]*>)", re.I | re.S)
#: Elements whose content is markup, but no text of the page.
SILENT = frozenset("annotation annotation-xml canvas object select svg template".split())
SILENT_TAGS = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|script(?=[\s>])[^>]*(?<!/)>.*?(?:</script\s*>|\Z)"
    rf"|(?P<end>/?)(?P<tag>{'|'.join(sorted(SILENT))})(?=[\s/>]){ATTRIBUTES}>)", re.I | re.S)
#: The parts of a formula that hold its text. They are set apart, or the fraction 1/2 would read 12.
FORMULA = frozenset("mi mn mo ms mtext".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that end the text before them and begin a block of their own.
BLOCK = frozenset("""address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end an open one of the same kind.
NO_NESTING = frozenset("p li dt dd tr td th option".split())


@dataclass
class TextBlock:
    """A block's text and its features."""

    text: str
    features: tuple[str, ...]


@dataclass
class _Open:
    tag: str
    features: tuple[str, ...]


def _text_features(text: str, linked: int) -> tuple[str, ...]:
    words = text.count(" ") + 1
    return ("any", f"words {min(words.bit_length(), 7)}", f"linked {round(4 * min(linked / len(text), 1))}",
            f"ends {text[-1] in '.!?:;\"”»'}", f"copyright {'©' in text[:40]}")


def _silent_ends(page: str) -> dict[int, int]:
    """Where each silent element ends, by where it starts; one that closes itself or has no end tag is empty and left out."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {tag: [] for tag in SILENT}
    for match in SILENT_TAGS.finditer(page):
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if not match["end"]:
            if tag != "svg" or not match["attributes"].endswith("/"):
                opened[tag].append(match.start())
        elif opened[tag]:
            ends[opened[tag].pop()] = match.end()
    return ends


def text_blocks(page: str) -> list[TextBlock]:
    """The page's non-empty text blocks in order; white space within each is one space."""
    found: list[TextBlock] = []
    opened: list[_Open] = [_Open("", ())]
    parts: list[str] = []
    linked = links = at = 0
    silent_ends = _silent_ends(page)

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(references.unescape("".join(parts)).split())
            if text:
                found.append(TextBlock(text, opened[-1].features + _text_features(text, linked)))
            parts.clear()
        linked = 0

    def close(tag: str) -> None:
        for k in range(len(opened) - 1, 0, -1):
            if opened[k].tag == tag:
                del opened[k:]
                return

    while match := MARKUP.search(page, at):
        if match.start() > at:
            parts.append(page[at:match.start()])
            linked += (match.start() - at) * (links > 0)
        at = silent_ends.get(match.start(), match.end())
        tag = (match["tag"] or "").lower()
        if tag == "a":
            links = 0 if match["end"] else 1
        elif tag == "br" or tag in FORMULA:
            parts.append(" ")
        elif tag in BLOCK:
            flush()
            if match["end"]:
                close(tag)
                continue
            links = 0
            if tag in NO_NESTING and opened[-1].tag == tag:
                opened.pop()
            if tag not in VOID:
                names = {w for m in NAMES.finditer(match["attributes"]) for w in re.findall("[a-z]+", "".join(filter(None, m.groups())).lower())}
                own = tuple(f"in {x}" for x in (tag, *(f".{name}" for name in sorted(names))))
                opened.append(_Open(tag, tuple(dict.fromkeys(opened[-1].features + own))))
    parts.append(page[at:])
    flush()
    return found


@dataclass
class ChainModel:
    """What each feature adds to a block's score for being article text, and the scores of neighbouring labels."""

    weights: dict[str, float]
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def label(self, blocks: list[TextBlock]) -> list[int]:
        """The best labelling of the whole page, by Viterbi's algorithm; 1 is article text."""
        (stay, enter), (leave, remain) = self.moves.tolist()
        weight, outside, inside, back = self.weights.get, 0.0, 0.0, []
        for k, block in enumerate(blocks):
            score = sum([weight(name, 0.0) for name in block.features])
            if not k:
                inside = score
                continue
            back.append((outside + stay < inside + leave, outside + enter < inside + remain))
            outside, inside = max(outside + stay, inside + leave), max(outside + enter, inside + remain) + score
        labels = [int(inside > outside)] if blocks else []
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1]


def fit_chain(pages: list[tuple[str, set[str]]]) -> ChainModel:
    """A model fitted to pages and the texts of each that are article text, by penalised likelihood."""
    rows = [text_blocks(page) for page, _ in pages]
    names = {name: k for k, name in enumerate(sorted({f for row in rows for b in row for f in b.features}))}
    n, longest = len(rows), max(map(len, rows))
    page_of, place, feature = np.array([(p, t, names[f]) for p, row in enumerate(rows) for t, b in enumerate(row) for f in b.features]).T
    truth = np.zeros((n, longest), int)
    exists = np.arange(longest) < np.array([len(row) for row in rows])[:, None]
    for p, (row, (_, main)) in enumerate(zip(rows, pages)):
        truth[p, :len(row)] = [any(part in block.text for part in main) for block in row]
    pairs = exists[:, 1:]
    seen = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    theta = np.zeros(len(names) + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        moves = theta[-4:].reshape(2, 2)
        scores = np.zeros((n, longest, 2))
        scores[..., 1] = np.bincount(page_of * longest + place, theta[feature], n * longest).reshape(n, longest)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            forward[:, t] += np.logaddexp(forward[:, t - 1, :1] + moves[0], forward[:, t - 1, 1:] + moves[1])
        for t in range(longest - 2, -1, -1):
            ahead = (scores + backward)[:, t + 1, None, :] + moves
            backward[:, t] = np.where(exists[:, t + 1, None], np.logaddexp(ahead[..., 0], ahead[..., 1]), 0)
        total = np.logaddexp(*(forward + backward)[:, 0].T)
        chance = np.exp((forward + backward)[..., 1] - total[:, None])
        both = np.exp(forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - total[:, None, None, None])
        wrong = np.where(exists, chance - truth, 0)
        slope = np.concatenate([np.bincount(feature, wrong[page_of, place], len(names)),
                                ((both * pairs[..., None, None]).sum((0, 1)) - seen).ravel()]) + HELD_BACK * n * theta / 100
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        theta = theta - STEP_SIZE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return ChainModel(dict(zip(names, theta.tolist())), theta[-4:].reshape(2, 2))


@functools.cache
def trained_model() -> ChainModel:
    """The model fitted to the labelled pages of this library."""
    return fit_chain(labelled_pages(TRAINING_PAGES))


def main_text(page: str, model: ChainModel) -> str:
    blocks = text_blocks(page)
    return " ".join(block.text for block, label in zip(blocks, model.label(blocks)) if label)


def extract_text(pages: DataFrame, model: ChainModel, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) and ``text``, the article of each page; it replaces a column of that name.

    A null or empty page, and one without an article, has an empty text.
    """
    def make() -> Callable[[pa.Array], list[pa.Array]]:
        return lambda column: [pa.array([main_text(page.as_py() or "", model) for page in column], pa.string())]

    return with_arrow_columns(pages, [html], StructType([StructField("text", StringType())]), make, keep)
