"""Main text of web pages: the best-scoring run of words and tags.

A page is a row of words and tags. A word's weight follows from the elements it
stands in, a tag costs a little; both weights come from labelled pages, which are
those that mark their article themselves. One linear scan finds the contiguous
region with the highest sum. Blocks inside it that score below zero, such as an
advert in the middle of an article, are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strata.llm.words import small_batches

#: HTML's elements without an end tag, those that start a new block of text, and those whose content is never text of the page.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
INLINE = frozenset(
    "a abbr acronym audio b bdi bdo big canvas center cite code data datalist del dfn em font hgroup i ins kbd label legend map mark marquee meter nobr "
    "optgroup output picture progress q rp rt ruby s samp search slot small span strike strong sub sup time tt u var video".split()
)
#: RAW holds plain characters up to its end tag, or else to the end of the page. HIDDEN holds elements; without an end tag it ends where a block starts.
RAW = "script|style|textarea|iframe|title"
HIDDEN = frozenset("noscript template select button svg math object".split())
ENDS_HIDDEN = BLOCKS - {"option"} | {"br"}
#: Drawings and formulas, whose elements can close themselves, and what ends them besides blocks.
FOREIGN, ENDS_FOREIGN = frozenset(("svg", "math")), frozenset("b code em i img small span strong sub sup u".split())
#: Elements that show nothing. A head ends by itself, as all that it can hold is here, in RAW or in HIDDEN.
UNSEEN = frozenset("head meta link base".split())
#: Elements around an article, and the names that sites give to them.
AROUND = frozenset("nav header footer aside form menu dialog fieldset".split())
AROUND_NAMES = re.compile(
    r"^(ads?|adverts?|advertisement|sponsor(ed)?|promo(tion)?|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|"
    r"nav(bar|igation)?|menu|breadcrumbs?|side-?bar|widgets?|header|masthead|footer|foot|comments?|commentlist|disqus|replies|reply|responses?|"
    r"discussion|related|recommended|share|sharing|social|subscribe|newsletter|signup|login|search|tags|pagination|pager|skip|complementary|contentinfo)$"
)
#: Words that such names are combined with, as in ``site-header`` or ``ad-box``. Names with other words, such as ``has-sidebar``, tell of a layout.
PLACES = re.compile(
    r"^(\d*|area|article|bar|block|bottom|box|button|buttons|col|column|container|content|entry|form|global|group|holder|icons?|inner|items?|left|links?|list|"
    r"main|meta|outer|page|panel|posts?|primary|right|row|secondary|section|site|slot|text|title|top|unit|wp|wrap|wrapper|zone)$"
)
ARTICLE = frozenset(("article", "main"))
#: Elements whose tag is a kind of its own. All others are one kind, so that any depth has few kinds.
KNOWN = BLOCKS | INLINE | HIDDEN | {"html"}
#: Elements that hold the article, whatever their names say.
WHOLE = frozenset(("html", "body", "main"))

#: What a closed element of HIDDEN holds: anything but its own tags, or else whole elements of its name.
_OTHER = r"[^<]++|<(?!/?(?P=hidden)(?![^\s/>]))"
_SAME = rf"<(?P=hidden)(?:\s[^>]*)?(?:/>|(?<!/)>(?:{_OTHER})*+</(?P=hidden)\s*>)"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})(?![^\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*(?:>|\Z)|"
    rf"<(?P<hidden>{'|'.join(sorted(HIDDEN))})(?![^\s/>])[^>]*(?<!/)>(?:{_OTHER}|{_SAME})*+</(?P=hidden)\s*>|"
    r"<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|</[^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


class Run(NamedTuple):
    """Text between two tags: the kinds of element around it, its number of block, and the tags since the last run."""

    text: str
    kinds: frozenset[str]
    block: int
    tags: int


def _kinds(tag: str, attributes: str) -> frozenset[str]:
    """What an element says about its text: its tag, and "." if it is named like a part that surrounds articles."""
    kinds = {tag if tag in KNOWN else "other"}
    for match in _NAMES.finditer(attributes) if tag not in WHOLE else ():
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            parts = [x for x in re.split(r"[-_]+", name) if not PLACES.match(x)]
            if AROUND_NAMES.match(name) or parts and all(map(AROUND_NAMES.match, parts)):
                kinds.add(".")
    return frozenset(kinds)


class _Elements:
    """The elements of a page in order, each with the one around it, its own kinds and the characters of text in it."""

    def __init__(self) -> None:
        self.parents, self.own, self.sizes = [0], [frozenset()], [0]

    def add(self, parent: int, kinds: frozenset[str]) -> int:
        self.parents.append(parent)
        self.own.append(kinds)
        self.sizes.append(0)
        return len(self.own) - 1

    def _around_article(self) -> set[int]:
        """The elements that are or hold the article, so that they can't be what surrounds it.

        These are the first ``article`` (later ones can be comments), and what holds ``main``, or half of the text and
        the first ``article``, or nearly all text and a main heading."""
        sizes, holds = self.sizes[:], [0] * len(self.own)
        first = next((i for i, kinds in enumerate(self.own) if "article" in kinds), 0)
        for i in range(len(self.own) - 1, 0, -1):
            above = self.parents[i]
            sizes[above] += sizes[i]
            holds[above] |= holds[i] | 4 * ("main" in self.own[i]) | 2 * (i == first) | ("h1" in self.own[i])
        return {first} | {i for i, x in enumerate(holds) if x & 4 or x & 2 and 2 * sizes[i] >= sizes[0] or x & 1 and 10 * sizes[i] >= 9 * sizes[0]}

    def kinds(self) -> list[frozenset[str]]:
        """The kinds of each element and all around it."""
        wrappers = self._around_article() if any(map(_around, set(self.own))) else ()
        found = [frozenset()]
        for i in range(1, len(self.own)):
            own, above = self.own[i], found[self.parents[i]]
            if i in wrappers and _around(own):
                own = frozenset(k for k in own if not _around((k,)))
            found.append(above if own <= above else above | own)
        return found


def runs(page: str) -> list[Run]:
    """The texts of a page in order. Unclosed elements end with the element around them."""
    elements, found = _Elements(), []
    stack: list[tuple[str, int]] = [("", 0)]
    places: dict[str, list[int]] = defaultdict(list)  # of each tag in the stack; those at or above its end are out of date
    at = block = tags = hidden = 0  # hidden: the place in the stack of an unclosed element whose text is not shown
    for match in _MARKUP.finditer(page):
        text = "" if hidden else page[at : match.start()]
        if text and not text.isspace():
            found.append((text, stack[-1][1], block, tags))
            elements.sizes[stack[-1][1]] += len(text)
            tags = 0
        elif text:
            found.append((" ", stack[-1][1], block, 0))
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag in UNSEEN:
            continue
        foreign = hidden and stack[hidden][0] in FOREIGN
        if (foreign or tag in FOREIGN) and match["rest"].endswith("/"):
            continue
        if hidden and not match["end"] and (tag in ENDS_HIDDEN or foreign and tag in ENDS_FOREIGN):
            del stack[hidden:]
            hidden = 0
        tags += not hidden
        block += tag in BLOCKS
        if match["end"]:
            open_at = places[tag]
            while open_at and (open_at[-1] >= len(stack) or stack[open_at[-1]][0] != tag):
                open_at.pop()
            if open_at:
                depth = open_at.pop()
                del stack[depth:]
                hidden = hidden if hidden < depth else 0
        elif tag not in VOID:
            if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and stack[-1][0] == tag:
                stack.pop()
            hidden = hidden or (len(stack) if tag in HIDDEN else 0)
            places[tag].append(len(stack))
            stack.append((tag, elements.add(stack[-1][1], _kinds(tag, match["rest"] or ""))))
        elif tag == "br":
            found.append((" ", stack[-1][1], block, 0))
    if page[at:].strip() and not hidden:
        found.append((page[at:], stack[-1][1], block, tags))
        elements.sizes[stack[-1][1]] += len(page) - at
    kinds = elements.kinds()
    return [Run(text, kinds[element], *rest) for text, element, *rest in found]


def _around(kinds: Iterable[str]) -> bool:
    return any(k == "." or k in AROUND for k in kinds)


class Weights:
    """Log odds that a word stands in an article, by kind of element around it, and the cost of a tag."""

    def __init__(self, pages: Iterable[str]):
        inside, outside, tags, words = Counter(), Counter(), [1, 1], [1, 1]
        for page in pages:
            for run in runs(page):
                main = bool(run.kinds & ARTICLE) and not _around(run.kinds)
                n = len(run.text.split())
                words[main] += n
                tags[main] += run.tags
                for kind in run.kinds:
                    (inside if main else outside)[kind] += n
        # Kinds that surround articles start as if seen outside of them, so that a site without any is judged as well.
        self.kinds = {
            k: math.log((inside[k] + 1) / (outside[k] + 1) * words[0] / words[1]) for k in inside.keys() | outside.keys() if not _around(frozenset([k])) and k not in ARTICLE
        }
        density = [tags[i] / words[i] for i in (0, 1)]
        self.tag = min(0.2, max(0.02, math.log(max(1.01, density[0] / density[1])) / 20))

    def word(self, kinds: frozenset[str], marked: bool) -> float:
        """Up to 2; below zero for what surrounds articles and for all outside of a marked article.

        Where the page marks its article, the marks are trusted: what else stands in it hardly ends the region."""
        if _around(kinds) or marked and not kinds & ARTICLE:
            return -0.01 if marked else -0.5
        known = [self.kinds[k] for k in kinds if k in self.kinds]
        return min(2.0, max(0.5, 1 + sum(known) / max(1, len(known))))


def main_text(page: str | None, weights: Weights) -> str:
    """The blocks of the best region, one per line; empty for a page that is null, empty or without text."""
    found = runs(page or "")
    marked = any(run.kinds & ARTICLE and not _around(run.kinds) and not run.text.isspace() for run in found)
    scores = [weights.word(run.kinds, marked) for run in found]
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, (run, score) in enumerate(zip(found, scores)):
        total -= weights.tag * run.tags * (0.01 if marked else 1)
        if total <= 0:
            total, start = 0.0, i
        total += score * len(run.text.split())
        if total > best:
            best, region = total, (start, i + 1)
    blocks: dict[int, list[str]] = {}
    for run, score in zip(found[slice(*region)], scores[slice(*region)]):
        if score > 0:
            blocks.setdefault(run.block, []).append(run.text)
    texts = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(x for x in texts if x)


def learn_weights(pages: DataFrame, text: str = "html", most: int = 500) -> Weights:
    """Learn from about ``most`` pages that mark their article, chosen by hash."""
    marked = pages.select(F.col(text).alias("text")).where(F.col("text").rlike("(?i)<(article|main)[ >]"))
    share = min(1.0, most / max(1, marked.count()))
    sample = marked.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    return Weights(row.text for row in sample.limit(2 * most).collect())


def extract_main_text(pages: DataFrame, weights: Weights, text: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep``, and the main ``text`` of every page with its length ``n_chars`` in characters."""
    schema = T.StructType([pages.schema[c] for c in keep]).add("text", "string").add("n_chars", "long")
    arrow = to_arrow_schema(schema)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "whole_page"):
            texts = [main_text(page, weights) for page in batch.column("whole_page").to_pylist()]
            columns = [*(batch.column(i) for i in range(len(keep))), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays([x.cast(f.type) for x, f in zip(columns, arrow)], schema=arrow)

    return pages.select(*keep, F.col(text).alias("whole_page")).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages, learn_weights(pages))
