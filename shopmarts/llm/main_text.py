"""Main text of web pages.

A page is cut into flat blocks of text at its block tags. Each block is described by
its number of words, its link density (the share of words in links), the same two for
the blocks before and after it, and the kind of region it stands in. A decision tree,
trained on the small table of labelled blocks below, says which blocks belong to the
article. Those are joined in page order.

Every page is read whole, in the task that reads its row; nothing is shuffled. A page
that is null or has no article text gives an empty text. Broken markup is read as far
as it goes: unclosed elements end with their parents, and a tag cut off by the end of
the page is dropped.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopmarts.llm.decision_tree import fit_tree, predict

#: Blocks labelled by hand. Words and link density of the block, the one before and the one after; region; 1 for article text.
LABELLED_BLOCKS = """
words links  words links  words links  region  article
42    0.00   8     0.00   55    0.02   1       1
8     0.00   6     1.00   42    0.00   1       1
1     0.00   60    0.00   35    0.00   1       1
3     1.00   44    0.00   51    0.00   1       1
2     0.00   1     0.00   2     0.00   1       1
120   0.05   30    0.00   18    0.00   1       1
12    0.50   70    0.00   64    0.03   1       1
4     0.00   0     0.00   0     0.00   1       1
1     1.00   0     0.00   1     1.00   -1      0
2     1.00   1     1.00   3     1.00   -1      0
7     0.00   2     1.00   9     0.00   -1      0
25    0.00   7     0.00   40    0.00   -1      0
60    0.00   44    0.00   30    0.00   -1      0
9     0.20   80    0.00   0     0.00   -1      0
14    0.00   3     0.00   90    0.00   -1      0
150   0.00   20    0.00   33    0.00   -1      0
65    0.00   9     0.00   70    0.00   0       1
48    0.04   65    0.00   52    0.00   0       1
30    0.10   55    0.00   38    0.00   0       1
22    0.00   40    0.00   36    0.02   0       1
9     0.00   30    0.00   65    0.00   0       1
3     0.00   48    0.00   57    0.00   0       1
5     0.00   61    0.00   44    0.00   0       1
7     0.00   2     1.00   72    0.00   0       1
6     0.00   3     1.00   58    0.00   0       1
18    0.00   47    0.00   4     0.50   0       1
16    0.00   52    0.00   3     1.00   0       1
1     1.00   0     0.00   1     1.00   0       0
2     1.00   1     1.00   2     1.00   0       0
3     1.00   2     1.00   7     0.00   0       0
12    0.90   3     1.00   14    0.80   0       0
20    0.80   40    0.00   18    0.90   0       0
5     1.00   66    0.00   4     1.00   0       0
4     0.25   35    0.00   2     1.00   0       0
3     0.00   2     1.00   2     1.00   0       0
6     0.00   3     1.00   5     0.40   0       0
5     0.00   4     0.50   0     0.00   0       0
8     0.10   5     0.60   0     0.00   0       0
45    0.00   2     0.00   2     0.00   0       1
43    0.02   2     0.00   1     0.00   0       1
70    0.00   1     1.00   1     1.00   0       1
90    0.01   4     0.00   2     0.50   0       1
28    0.00   3     0.00   6     0.00   0       1
33    0.05   0     0.00   3     0.00   0       1
55    0.00   0     0.00   0     0.00   0       1
21    0.00   5     0.00   22    0.00   0       1
110   0.12   6     0.00   3     1.00   0       1
2     0.00   45    0.00   43    0.02   0       1
2     0.00   0     0.00   45    0.00   0       1
1     0.00   28    0.00   31    0.00   0       1
40    0.90   2     1.00   44    0.00   0       0
30    1.00   3     0.00   60    0.00   0       0
2     1.00   2     1.00   45    0.00   0       0
4     0.00   3     0.00   3     0.00   0       0
2     0.00   1     0.00   4     0.00   0       0
45    0.00   43    0.00   50    0.00   -1      0
22    0.00   1     0.00   33    0.00   -1      0
3     0.00   40    0.00   41    0.00   -1      0
70    0.02   60    0.00   12    0.00   -1      0
1     0.00   0     0.00   52    0.00   -1      0
13    0.00   2     1.00   45    0.00   -1      0
31    0.00   70    0.00   50    0.00   -1      0
5     0.00   55    0.00   60    0.00   -1      0
3     0.00   2     0.00   3     0.00   1       1
2     1.00   1     1.00   3     1.00   1       1
5     0.40   3     1.00   1     0.00   1       1
1     0.00   4     0.00   0     0.00   1       1
9     1.00   2     0.00   2     0.00   1       1
"""

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Their content is never text of the page.
UNSEEN = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select", "button", "object", "math", "canvas", "video", "audio"}
SIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog"}
SIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"}
#: Words in a class or id that name parts around an article.
SIDE_NAMES = set("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies disclaimer footer gdpr header login masthead menu nav navbar navigation newsletter notice notices pagination paywall popup promo promoted promotion related search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: Words that say nothing of a part's kind, next to such names.
PLAIN_NAMES = {"articles", "bar", "box", "container", "form", "links", "posts", "slot", "unit", "wrapper"}
COMMENT_NAMES = {"comment", "comments", "commentlist", "disqus", "replies", "respond", "responses"}
TOKEN = re.compile(r"""<(?:!--(?:.*?-->|.*)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|[!?/][^>]*+>)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
ARTICLE, PLAIN, SIDE, CLOSED = 1, 0, -1, -2


def _region(tag: str, attributes: str, around: int) -> int:
    """The region that an element opens inside another. Nothing leaves a closed one; an article can stand in a side one.

    Inside an article a name marks a side part only if none of its words means anything else: `cookie-notice` does, `section-header` does not.
    """
    whole, role = [], ""
    if attributes:
        for key, *values in ATTRIBUTE.findall(attributes):
            if key.lower() == "role":
                role = "".join(values).lower()
            else:
                whole += [set(re.findall(r"[a-z]+", name)) for name in "".join(values).lower().split()]
    names = set().union(*whole)
    if around == CLOSED or tag in SIDE_TAGS or role in SIDE_ROLES or names & COMMENT_NAMES:
        return CLOSED
    if tag in ("html", "body"):
        return PLAIN
    if (any(name & SIDE_NAMES and name <= SIDE_NAMES | PLAIN_NAMES for name in whole) if around == ARTICLE else names & SIDE_NAMES) or (tag == "header" and around != ARTICLE):
        return SIDE
    return ARTICLE if tag in ("article", "main") or role in ("main", "article") else around


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """The page's blocks in order: text, words, words in links, and region."""
    blocks: list[tuple[str, int, int, int]] = []
    open_tags: list[tuple[str, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    in_link, region, at = False, PLAIN, 0
    end = page.rfind(">") + 1
    cut_off = re.search(r"<[a-zA-Z/!?]", page[end:])
    whole = page if cut_off is None else page[: end + cut_off.start()]

    def text(piece: str) -> None:
        if piece:
            parts.append(piece)
            if in_link:
                linked.append(piece)

    def close_block() -> None:
        if parts:
            words = references.unescape("".join(parts)).split()
            if words:
                blocks.append((" ".join(words), len(words), len(references.unescape(" ".join(linked)).split()), region))
            parts.clear()
            linked.clear()

    while found := TOKEN.search(whole, at):
        text(whole[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:  # an end tag
            if tag == "a":
                in_link = False
            if tag not in INLINE:
                close_block()
                if any(t == tag for t, _ in open_tags):
                    while open_tags.pop()[0] != tag:
                        pass
                    region = open_tags[-1][1] if open_tags else PLAIN
        elif tag in UNSEEN:
            if not found[3].endswith("/"):
                closing = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(whole, at)
                at = closing.end() if closing else len(whole)
        elif tag == "a":
            in_link = True
        elif tag == "br":
            text(" ")
        elif tag not in INLINE:
            close_block()
            if tag not in VOID:
                if open_tags and open_tags[-1][0] == "p":  # a paragraph ends where the next block begins
                    open_tags.pop()
                    region = open_tags[-1][1] if open_tags else PLAIN
                region = _region(tag, found[3], region)
                open_tags.append((tag, region))
    text(whole[at:])
    close_block()
    return blocks


@lru_cache(maxsize=1)
def article_tree():
    """The decision tree, fitted on the labelled blocks."""
    rows = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()[1:]], dtype=float)
    return fit_tree(rows[:, :-1], rows[:, -1])


def main_texts(pages: list[str | None]) -> list[str]:
    """The article text of each page."""
    blocks = [text_blocks(page or "") for page in pages]
    counts = np.array([len(b) for b in blocks], dtype=int)
    if not counts.sum():
        return [""] * len(pages)
    own = np.array([(words, linked / words) for page in blocks for _, words, linked, _ in page])
    region = np.array([max(r, SIDE) for page in blocks for *_, r in page])
    page_of = np.repeat(np.arange(len(pages)), counts)
    same = np.append(page_of[1:] == page_of[:-1], False)[:, None]
    after = np.where(same, np.roll(own, -1, axis=0), 0)
    before = np.where(np.roll(same, 1, axis=0), np.roll(own, 1, axis=0), 0)
    chosen = iter(predict(article_tree(), np.column_stack([own, before, after, region])) > 0.5)
    return [" ".join([text for text, *_ in page if next(chosen)]) for page in blocks]


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """The pages with their html replaced by the article's text; other columns stay."""
    kept = [c for c in pages.columns if c not in (html_column, text_column)]
    schema = pages.select(*kept).schema.add(text_column, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                texts = pa.array(main_texts(rows.column(0).to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], texts], [*kept, text_column])

    return pages.select(html_column, *kept).mapInArrow(run, schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Article text of every page, with its length in characters."""
    texts = extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return texts.selectExpr("page_id", "url", "text", "cast(length(text) as long) n_chars")
