"""Extract a page's main text with a conditional random field over its text blocks.

A page is a chain of leaf blocks: stretches of text between block-level tags.
Each block has features of its ancestors (tags and words of their classes) and
of its text.  A linear-chain conditional random field, trained on labelled
pages, gives the most likely labelling of the whole chain by Viterbi decoding.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm.samples import map_arrow
from reelhouse.tables import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
UNSEEN = {"script", "style", "noscript", "template", "textarea", "svg"}
WHITE = re.compile("[ \t\n\r\f\v]+")
CLASS_WORD = re.compile("[a-z]+")


@dataclass
class Block:
    text: str
    features: list[str]
    wanted: bool | None = None


@dataclass
class OpenTag:
    """A tag that isn't closed yet, and what holds for all text below it."""

    name: str
    features: list[str]
    wanted: bool | None
    inner: str
    hidden: bool


TOP = OpenTag("", [], None, "none", False)


class BlockReader(HTMLParser):
    """Collects the leaf blocks of one page.  Unclosed and stray tags are tolerated, and no block looks at all open tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.stack: list[OpenTag] = []
        self.open: Counter[str] = Counter()
        self.around: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = WHITE.sub(" ", "".join(self.parts)).strip(" ")
        if text:
            top = self.stack[-1] if self.stack else TOP
            features = set(self.around)
            features |= {"bias", f"inner {top.inner}", f"length {min(len(text).bit_length(), 9)}",
                         f"links {min(4, 5 * self.linked // len(text))}"}
            features |= {"copyright"} if "©" in text else set()
            features |= {"sentence"} if text[-1] in ".!?\"'" else set()
            self.blocks.append(Block(text, sorted(features), top.wanted))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if tag == "p":
                self.leave("p")
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
            top = self.stack[-1] if self.stack else TOP
            wanted = next((v == "yes" for k, v in attrs if k == "data-wanted"), top.wanted)
            own = [] if tag in INLINE else [f"in {tag}", *(f"class {w}" for w in CLASS_WORD.findall(named))]
            self.stack.append(OpenTag(tag, own, wanted, top.inner if tag in INLINE else tag, top.hidden or tag in UNSEEN))
            self.open[tag] += 1
            self.around.update(own)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.leave(tag)

    def close_at(self, tag: str) -> int | None:
        if not self.open[tag]:
            return None
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].name == tag:
                return i
            if tag == "p" and self.stack[i].name not in INLINE:
                return None  # a paragraph ends within its container only
        return None

    def leave(self, tag: str) -> None:
        at = self.close_at(tag)
        while at is not None and len(self.stack) > at:
            left = self.stack.pop()
            self.open[left.name] -= 1
            for f in left.features:
                self.around[f] -= 1
                if not self.around[f]:
                    del self.around[f]

    def parse_comment(self, i: int, report: int = 1) -> int:
        """A comment without an end takes the rest of the page."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Marked sections, known or not, are no text."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_data(self, data: str) -> None:
        if not self.stack or not self.stack[-1].hidden:
            self.parts.append(data)
            if any(tag.name == "a" for tag in self.stack[-3:]):
                self.linked += len(data)


def read_blocks(html: str | None) -> list[Block]:
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks

#: Page parts for training: containers of the main text, and parts that don't belong to it.  ``%s`` takes text.
CONTAINERS = ["<article>%s</article>", "<main>%s</main>", "<main><article>%s</article></main>", '<div class="content">%s</div>',
              '<div class="post body">%s</div>', '<div id="article text">%s</div>', '<section class="story entry">%s</section>',
              '<div role="main">%s</div>']
UNWANTED = ["<nav><ul><li><a>%s</a></li><li><a>%s</a></li></ul></nav>", "<header><p>%s</p><a>%s</a></header>",
            "<footer><p>%s</p>&copy; %s</footer>", "<footer>&copy; %s &middot; %s</footer>", "<aside><h3>%s</h3><p>%s</p></aside>",
            '<div class="sidebar"><h3>%s</h3><p>%s</p></div>', '<div class="ad">%s</div>', '<div class="ads advert banner">%s</div>',
            '<div class="sponsored promo"><p>%s</p></div>', '<div class="cookie notice consent"><p>%s</p><button>%s</button></div>',
            "<form><label>%s</label><button>%s</button></form>", '<div class="newsletter subscribe"><p>%s</p></div>',
            '<div class="comments"><h3>%s</h3><p>%s</p><p>%s</p></div>', '<section id="comments"><div class="comment"><p>%s</p></div></section>',
            '<div class="menu navigation"><a>%s</a><a>%s</a></div>', '<div class="related share social"><a>%s</a><p>%s</p></div>',
            '<div class="breadcrumb"><a>%s</a></div>', '<div class="header">%s</div>', '<div class="footer"><p>%s</p></div>',
            '<div class="popup modal alert"><p>%s</p></div>', '<div class="disclaimer legal">%s</div>']
WANTED_BLOCKS = ["<p>%s</p>", "<p>%s</p>", "<p>%s</p>", "<h2>%s</h2>", "<ul><li>%s</li><li>%s</li></ul>", "<blockquote>%s</blockquote>",
                 "<p><b>%s<br>", "<pre>%s</pre>", "<table><tr><td>%s</td><td>%s</td></tr></table>", "<div>%s</div>"]


def labelled_pages(count: int = 400, seed: int = 5) -> list[str]:
    """Made-up training pages; ``data-wanted`` on a part says whether it belongs to the main text."""
    draw = np.random.default_rng(seed)
    any_of = lambda options: options[draw.integers(len(options))]
    mark = lambda part, wanted: re.sub("^<[a-z0-9]+", lambda m: f'{m[0]} data-wanted="{wanted}"', part)

    def fill(part: str) -> str:
        say = lambda: "".join("word " * int(draw.choice([1, 3, 12, 60]))).strip() + any_of(["", ".", "."])
        return re.sub("%s", lambda _: say(), part)

    pages = []
    for _ in range(count):
        around = lambda most: "".join(mark(fill(any_of(UNWANTED)), "no") for _ in range(draw.integers(most + 1)))
        inner = "<h1>%s</h1>" * int(draw.integers(2)) + "".join(any_of(WANTED_BLOCKS) for _ in range(draw.integers(1, 8)))
        inner = fill(inner) + (around(1) if draw.random() < 0.4 else "") + fill("<p>%s</p>")
        head = mark(fill("<title>%s</title>"), "no")
        pages.append(f"<html><head>{head}</head><body>{around(4)}{mark(any_of(CONTAINERS) % inner, 'yes')}{around(4)}</body></html>")
    return pages


@dataclass
class ChainField:
    """Weights of a two-label chain: one for each feature (for the label 1), and ``moves[a, b]`` between neighbours."""

    weights: dict[str, float]
    moves: np.ndarray

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels (Viterbi); a tie goes to the label 0."""
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        best0, best1, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            own = sum(self.weights.get(f, 0.0) for f in block.features)
            if i:
                from0, from1 = best1 + to0 > best0 + stay0, best1 + stay1 > best0 + to1
                back.append((from0, from1))
                best0, best1 = max(best0 + stay0, best1 + to0), max(best0 + to1, best1 + stay1)
            best1 += own
        labels = [best1 > best0] if blocks else []
        for from0, from1 in reversed(back):
            labels.append(from1 if labels[-1] else from0)
        return labels[::-1]


def train_field(pages: list[str], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> ChainField:
    """Maximum likelihood by stochastic gradient steps; forward and backward sums give the expected labels."""
    weights: dict[str, float] = {}
    moves = np.zeros((2, 2))
    chains = [[b for b in read_blocks(page) if b.wanted is not None] for page in pages]
    for turn in range(rounds):
        step = rate / (1 + turn)
        for chain in filter(None, chains):
            n = len(chain)
            own = np.zeros((n, 2))
            own[:, 1] = [sum(weights.get(f, 0.0) for f in b.features) for b in chain]
            forward, backward = own.copy(), np.zeros((n, 2))
            for i in range(1, n):
                forward[i] += np.logaddexp(*(forward[i - 1][:, None] + moves))
                backward[n - 1 - i] = np.logaddexp(*(moves + own[n - i] + backward[n - i]).T)
            total = np.logaddexp(*forward[-1])
            expected = np.exp(forward + backward - total)
            truth = np.array([int(b.wanted) for b in chain])
            for block, error in zip(chain, truth - expected[:, 1]):
                for f in block.features:
                    weights[f] = weights.get(f, 0.0) * (1 - decay) + step * error
            for i in range(1, n):
                moves -= step * np.exp(forward[i - 1][:, None] + moves + own[i] + backward[i] - total) / n
                moves[truth[i - 1], truth[i]] += step / n
    return ChainField(weights, moves)


def main_text(html: str | None, field: ChainField) -> str:
    blocks = read_blocks(html)
    return "\n\n".join(b.text for b, wanted in zip(blocks, field.decode(blocks)) if wanted)


def extract_main_text(pages: DataFrame, field: ChainField) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    Inside a block white space becomes one space; blocks are joined by an empty line, in page
    order.  A null or empty page, and one without main text, gives an empty text.
    """
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [main_text(html.as_py(), field) for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_arrow(pages, ["page_id", "url", "html"], run, f"page_id {kind}, url string, text string, n_chars long")


def main_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, base_dir, "pages"), train_field(labelled_pages()))
