"""Main text of web pages by a style tree of each site.

The pages of one host are laid over each other: a branch is a path of block elements with their
names. What all pages fill with the same few texts is part of the site; what differs from page
to page is content. Branches of low importance, and those whose element or name says that they
are a menu, an advert or the like, are removed from each page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidledger.llm.tables import read_corpus, stored
from aidledger.llm.words import hash_strings, text_slices

LEAST_IMPORTANCE = 0.35
LAYOUT_SHARE = 0.2

# A comment, a declaration or a tag. Quotes only count behind "=", and outside them a tag ends before the
# next "<", so text with a stray "<" stays text and no part of a page is read twice.
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^<>]*>|"
    r"<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|[=\"'])*+)>", re.S)
_NUMBERED = re.compile(r"[0-9a-f]*\d[0-9a-f]*")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_SPACE = re.compile(r"\s+")
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr acronym".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I) for tag in "script style iframe textarea noembed noframes xmp".split()}
NOISE = set("head title nav header footer aside form menu dialog button select option fieldset object canvas noscript "
            "template svg math".split()) | set(RAW)
LABELS = set("h1 h2 h3 h4 h5 h6 dt th caption figcaption summary".split())
DEEPEST = 256
MAIN = {"article", "main"}
NOISE_NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices "
                  "popup promo promotion related share sharing sidebar social sponsor sponsored subscribe toolbar "
                  "widget complementary contentinfo search".split())


def page_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The text blocks of a page in order: the path of block elements (``tag.name``) and the text."""
    return ((path, words) for path, _, words in numbered_blocks(page))


def numbered_blocks(page: str) -> Iterator[tuple[tuple[str, ...], tuple[int, ...], str]]:
    """Like ``page_blocks``, with a number for each element of the path that tells it from others of its name.

    Character references are decoded and white space becomes single spaces. Elements that are
    left open end where their parent does, paragraphs and list items also where the next begins.
    Numbers in names count as equal (``post-17`` is ``post-#``), so pages with ids of their own still
    share branches. Elements more than ``DEEPEST`` deep stand beside each other.
    """
    stack: list[str] = []
    numbers: list[int] = []
    text: list[str] = []
    at = 0
    while token := _TOKEN.search(page, at):
        closing, tag, attributes = token[1], (token[2] or "").lower(), token[3]
        text.append(page[at:token.start()])
        at = token.end()
        if not tag or tag in INLINE:
            continue
        if tag == "br":
            text.append(" ")
            continue
        words = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if words:
            yield tuple(stack), tuple(numbers), words
        text = []
        if tag in RAW:
            if not closing and not attributes.endswith("/"):
                end = RAW[tag].search(page, at)
                at = end.end() if end else len(page)
        elif closing:
            if any(s.partition(".")[0] == tag for s in stack):
                while stack.pop().partition(".")[0] != tag:
                    pass
                del numbers[len(stack):]
        elif tag not in VOID:
            if stack and tag in ("p", "li", "td", "tr", "dt", "dd", "option") and stack[-1].partition(".")[0] == tag or (
                    stack and stack[-1].partition(".")[0] == "p") or len(stack) == DEEPEST:
                stack.pop()
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()
            stack.append(".".join([tag, *sorted(set(_NUMBERED.sub("#", names).split()))]))
            numbers[len(stack) - 1:] = [token.start()]
    words = _SPACE.sub(" ", html.unescape("".join([*text, page[at:]]))).strip()
    if words:
        yield tuple(stack), tuple(numbers), words


def _says_noise(element: str) -> bool:
    return not NOISE_NAMES.isdisjoint(re.split(r"[^a-z]+", element.partition(".")[2]))


def holders(blocks: list[tuple[tuple[str, ...], tuple[int, ...], str]]) -> set[int]:
    """Numbers of the elements that hold most of a page's article, whatever their names say.

    The article is the text inside article elements, else inside the main element, else all text.
    """
    texts: dict[str, Counter] = {"article": Counter(), "main": Counter(), "": Counter()}
    for path, numbers, words in blocks:
        tags = [e.partition(".")[0] for e in path]
        if NOISE.isdisjoint(tags):
            for kind, sizes in texts.items():
                if not kind or kind in tags and not _says_noise(path[tags.index(kind)]):
                    sizes.update(dict.fromkeys((-1, *numbers), len(words)))
    sizes = next((s for s in texts.values() if s), Counter())
    return {number for number, size in sizes.items() if 2 * size > sizes[-1]}


def named_noise(path: tuple[str, ...], numbers: tuple[int, ...], holding: set[int]) -> bool:
    """Whether an element on the path is no content by its tag or by a word of its names.

    Names don't count on the whole page (html and body) and on elements in ``holding``.
    """
    inside = False
    for element, number in zip(path, numbers, strict=True):
        tag = element.partition(".")[0]
        if tag in NOISE and not (inside and tag == "header"):
            return True
        if tag not in ("html", "body") and number not in holding and _says_noise(element):
            return True
        inside = inside or tag in MAIN
    return False


def main_blocks(page: str, dull: set[str]) -> list[str]:
    """The texts of a page's blocks that are content.

    ``dull`` holds the branches of low importance. A heading or label there stays if the
    text that it stands before stays: the articles of a site may well share their headings.
    """
    blocks, kept, follows = list(numbered_blocks(page)), [], False
    holding = holders(blocks)
    for path, numbers, words in reversed(blocks):
        label = bool(path) and path[-1].partition(".")[0] in LABELS
        stays = not named_noise(path, numbers, holding) and (label and follows or "/".join(path) not in dull)
        if stays:
            kept.append(words)
        follows = stays or label and follows
    return kept[::-1]


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def style_tree(pages: DataFrame) -> DataFrame:
    """Importance of every branch of every host: ``host``, ``path``, ``pages`` and ``importance`` (0 to 1).

    Importance is the entropy of what the host's pages have at the branch, relative to the most
    it could be: near 1 if every page differs, near 0 if all are the same. Texts count for most,
    the layout of the branch (how many blocks it has there) for the rest. Exact copies of a page
    count once. One more page that differs from all others is assumed, so a few pages that
    agree by chance don't make a branch unimportant.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            rows: list[tuple[str, str, str, int, int]] = []
            keys = hash_strings(pc.fill_null(batch.column("html"), "")).view("i8").tolist()
            seen = dict(zip(zip(batch.column("host").to_pylist(), keys, strict=True), batch.column("html"), strict=True))
            for (host, key), page in seen.items():
                branches: dict[str, list[str]] = {}
                for path, text in page_blocks(page.as_py() or ""):
                    branches.setdefault("/".join(path), []).append(text)
                rows += [(host, path, "\n".join(texts), len(texts), key) for path, texts in branches.items()]
            if rows:
                host, path, text, layout, page = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(host), pa.array(path), pa.array(hash_strings(pa.array(text)).view("i8")),
                     pa.array(layout, pa.int64()), pa.array(page, pa.int64())], names=["host", "path", "text", "layout", "page"])

    kinds = F.explode(F.create_map(F.lit("text"), "text", F.lit("layout"), "layout")).alias("kind", "value")
    counted = (pages.select(host_of(F.col("url")).alias("host"), "html")
               .mapInArrow(count, "host string, path string, text long, layout long, page long").distinct()
               .select("host", "path", kinds).groupBy("host", "path", "kind", "value").agg(F.count("*").alias("n")))
    total = F.sum("n")
    entropy = 1 - F.sum(F.col("n") * F.log("n")) / (total + 1) / F.log(total + 1)
    share = F.when(F.col("kind") == "layout", LAYOUT_SHARE).otherwise(1 - LAYOUT_SHARE)
    return (counted.groupBy("host", "path", "kind").agg(total.alias("pages"), entropy.alias("entropy"))
            .groupBy("host", "path").agg(F.max("pages").alias("pages"), F.sum(F.col("entropy") * share).alias("importance")))


def extract_text(pages: DataFrame, least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``; blocks are joined by line breaks.

    A branch goes if its importance is below ``least_importance``, inside the article too (but for headings
    of text that stays), or if its names say what it is and it doesn't hold most of the article. Null or empty pages, and
    pages without content, give an empty text; pages without a host form a site of their own;
    repeated rows and other columns don't matter.
    """
    tree = stored(style_tree(pages).filter(F.col("importance") < least_importance)
                  .groupBy("host").agg(F.collect_set("path").alias("dull")))

    def text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for htmls, dulls in batches:
            yield pa.array(["\n".join(main_blocks(page.as_py() or "", set(dull.as_py() or ())))
                            for page, dull in zip(htmls, dulls, strict=True)], pa.string())

    main_text = F.arrow_udf(text, "string")
    return (pages.select("page_id", "url", "html", host_of(F.col("url")).alias("site"))
            .join(tree, F.col("site") == F.col("host"), "left")
            .select("page_id", "url", main_text("html", "dull").alias("text")))


def main_texts(spark, root: str) -> DataFrame:
    """Main text of all pages and its length in characters."""
    return extract_text(read_corpus(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
