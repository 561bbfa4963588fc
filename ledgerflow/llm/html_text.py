"""Extract the main text of web pages by the tag paths of their text.

Each run of text belongs to a path of open tags from the root. Text length and
punctuation give it a score, which counts less inside elements that look like
page furniture and is smoothed upwards over the paths around it. All text below
the path with the best score is content, but for furniture within it. Reader
comments score nothing, however long they are.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Elements whose text is never part of an article.
UNSEEN = set("script style noscript template head title button select option textarea input label dialog iframe object svg canvas".split())
#: Elements that mostly hold page furniture.
ASIDE = set("nav header footer aside menu form".split())
#: Words in a class, id or role that speak for furniture.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|header|footer|sidebar|aside|widget|comments?|replies|reply|respond|discuss\w*|disqus|cookies?|consent|notice|alert|popup|modal|subscribe|newsletter|signup|login|share|social|related|recommend\w*|complementary|contentinfo|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names of elements that hold reader comments, and of such that only say whether a page has any.
COMMENT_WORDS = re.compile(r"(?:^|[_-])(?:comments?|replies|reply|respond|discuss\w*|disqus\w*)(?:$|[_-])", re.IGNORECASE)
ABOUT_COMMENTS = re.compile(r"(?:^|[_-])(?:with|has|have|no|show|hide|allow|open|opened|closed|enabled|disabled|status)(?:$|[_-])", re.IGNORECASE)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand in a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: An opening tag that closes an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PUNCTUATION = re.compile(r"[.,;:!?…。、，]")
#: Elements that are parts of an article, and so never hold all of it.
PARTS = set("p h1 h2 h3 h4 h5 h6 section ul ol li dl dt dd blockquote pre figure figcaption table caption thead tbody tfoot tr td th address details summary".split())
#: What a punctuation mark adds to a text's score, in characters.
MARK = 20
#: Weight of text for each reason to take what is around it for furniture, of its score one path further up, and of elements that name the article.
DOUBT, FADE, NAMED = 0.05, 0.8, 5.0


class Path:
    """A path of tags: the path around it, its last tag, and what speaks against its text being content."""

    __slots__ = ("around", "below", "comments", "doubts", "inside", "score", "start", "tag")

    def __init__(self, around: Path | None, tag: str, doubt: str | None = None, comments: bool = False):
        self.around, self.tag, self.below, self.score = around, tag, {}, 0.0
        self.inside = doubt is not None
        self.doubts = around.doubts if around else frozenset()
        if doubt is not None and doubt not in self.doubts:
            self.doubts |= {doubt}
        self.comments = comments
        #: The longest part of the path that can hold a whole article.
        self.start = self if around is None or (tag not in PARTS and around.start is around) else around.start


class PathText(HTMLParser):
    """Collects blocks of text with their paths; elements with the same path share one ``Path``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.paths = [Path(None, "")]
        self.open: list[tuple[str, Path]] = []
        self.names: Counter[str] = Counter()
        self.skipped = 0
        self.blocks: list[tuple[Path, str]] = []
        self.parts: list[str] = []

    def _path(self) -> Path:
        return self.open[-1][1] if self.open else self.paths[0]

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self._path(), text))
        self.parts = []

    def _pop(self, size: int) -> None:
        while len(self.open) > size:
            tag, path = self.open[-1]
            if path is not (self.open[-2][1] if len(self.open) > 1 else self.paths[0]):
                self._end_block()
            self.open.pop()
            self.names[tag] -= 1
            self.skipped -= tag in UNSEEN

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag in VOID:
            self.parts.append(" " if tag == "br" else "")
            return
        if tag not in INLINE:
            self._end_block()
            for at in range(len(self.open) - 1, -1, -1):
                name = self.open[at][0]
                if name == "p" or name in CLOSES.get(tag, ()):
                    self._pop(at)
                    break
                if name not in INLINE:
                    break
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).split()
        comments = tag not in ("html", "body", "main") and any(COMMENT_WORDS.search(m) and not ABOUT_COMMENTS.search(m) for m in marks)
        found = next(filter(ASIDE_WORDS.search, marks), None) if tag not in ("html", "body", "article", "main") else None
        doubt = found or (tag if tag in ASIDE else "comments" if comments else None)
        around = self._path()
        if tag in INLINE and doubt:
            self._end_block()
        if tag in INLINE and not doubt:
            path = around
        elif (tag, doubt, comments) in around.below:
            path = around.below[tag, doubt, comments]
        else:
            path = around.below[tag, doubt, comments] = Path(around, tag, doubt, comments)
            self.paths.append(path)
        if tag in ("h1", "main"):  # so what is around isn't just comments
            while around and around.comments:
                around.comments, around = False, around.around
        self.open.append((tag, path))
        self.names[tag] += 1
        self.skipped += tag in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        if self.names[tag]:
            self._pop(next(at for at in range(len(self.open) - 1, -1, -1) if self.open[at][0] == tag))

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)

    def close(self) -> None:
        super().close()
        self._pop(0)
        self._end_block()


def main_text(html: str | None) -> str:
    """The blocks of a page's article, one per line. The time taken grows with the page, however deep its tags are nested."""
    page = PathText()
    page.feed(html or "")
    page.close()
    for path, text in page.blocks:
        path.score += len(text) + MARK * len(PUNCTUATION.findall(text))
    paths = page.paths  # each after the one around it
    comments = {}
    for path in paths:
        comments[path] = path.comments or (path.around is not None and comments[path.around])
    below = dict.fromkeys(paths, 0.0)
    fused = dict.fromkeys(paths, 0.0)
    for path in paths:
        if not comments[path]:
            value = path.score * DOUBT ** len(path.doubts)
            below[path] += value
            fused[path.start] += value
    for path in reversed(paths):
        if path.around is not None:
            below[path.around] += below[path]
            fused[path.around] += FADE * fused[path]
        if path.tag in ("article", "main"):
            fused[path] *= NAMED
    root = max(paths, key=fused.get)
    # Below the root, and in no furniture but such that holds most of the root's text.
    content = {root} if not comments[root] else set()
    for path in paths:
        if path.around in content and not path.comments and (not path.inside or 2 * below[path] > below[root]):
            content.add(path)
    return "\n".join(text for path, text in page.blocks if path in content)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to page_id and url; a null or empty page gives an empty text."""

    def extract(batches):
        for batch in batches:
            text = pa.array([main_text(html) for html in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], text], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")).selectExpr("page_id", "url", "text", "cast(char_length(text) as long) as n_chars")
