"""Extract articles from web pages, with one vote per host on where they are."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from hashlib import md5
from html.parser import HTMLParser
from itertools import accumulate
from operator import sub

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolegraph.llm.common import stored
from rolegraph.llm.urls import url_host

# Elements whose content is never part of an article.
SKIPPED_TAGS = set(
    "aside audio button canvas dialog footer head header iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
# Names in a class, an id or a role that mark page furniture, adverts, notices and reader comments.
SKIPPED_NAMES = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr hidden login masthead menu modal nav navbar navigation newsletter notice "
    "notices pager pagination popup promo recommended related replies respond search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe toolbar widget".split()
)
SERVED_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "consent", "cookie", "cookies", "gdpr", "sponsored"}
# Words that turn a name into a statement about the page, as in "no-ads" or "ads-enabled".
MODIFIERS = set("disabled enabled free has is no not on off with without".split())
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "respond"}
# Words that names of such parts are made up with, as in "site-footer" or "comments-area".
PLACE_NAMES = set(
    "area article bar block body bottom box button buttons container footer form global group header inner items left link "
    "links list main message outer page panel post posts primary right secondary section site thread title top wrap "
    "wrapper".split()
)
# Words in a class or an id that authors use for the article itself.
ARTICLE_NAMES = set("article body content entry main post story text".split())
# Elements that start a new block of text.
BLOCK_TAGS = set(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html "
    "form li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
) | SKIPPED_TAGS
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
# An element of the first kind ends where another of its group starts.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Longer paths of containers are told apart by a digest of what stands above.
LONGEST_PATH = 500
#: What one more level of nesting is worth against a share of the page's text.
DEPTH, ARTICLE_TAG, ARTICLE_NAME = 0.02, 0.5, 0.3


@lru_cache(4096)
def furniture(name: str) -> frozenset[str]:
    """What a single name marks: ``site-footer`` a footer, but ``no-sidebar`` and ``has-comments`` nothing.

    Adverts and notices are named after who serves them too, as in ``google-ads``.
    """
    words = frozenset(re.findall(r"(?<![a-z0-9])[a-z]+(?=[0-9]*(?![a-z0-9]))", name))
    served = not words.isdisjoint(SERVED_NAMES) and words.isdisjoint(MODIFIERS)
    return words & SKIPPED_NAMES if served or words <= SKIPPED_NAMES | PLACE_NAMES else frozenset()


class Page(HTMLParser):
    """Reads a page into blocks of text and the containers around them.

    ``blocks`` holds (text, length of its text in links, whether it is a main
    heading). Every container, and every mark (an element that is named like
    page furniture), knows the element around it and the range of blocks inside,
    so sums over an element need two lookups, however deep a page is nested.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool]] = []
        self.paths, self.slashes, self.bonus = [""], [0], [0.0]  # of each container
        self.around, self.mark_of, self.inside = [-1], [-1], [[0, None]]
        self.comments: list[bool] = []  # for each mark, whether it is one of reader comments
        self.mark_around: list[int] = []
        self.mark_inside: list[list] = []
        self.landmarks: list[int] = []  # the marks around main headings and articles, -1 for none
        # For each open element: tag, whether it is skipped, innermost container and mark, and the ranges that end with it.
        self.open: list[tuple[str, bool, int, int, list]] = [("", False, 0, -1, [])]
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()
        for held in (*self.inside, *self.mark_inside):
            held[1] = len(self.blocks) if held[1] is None else held[1]
        self.kept = [True] * len(self.blocks)
        self.add_up()
        self.drop_furniture(comments=True)
        self.drop_furniture(comments=False)

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append((text, self.linked, any(tag == "h1" for tag, *_ in self.open[-3:])))
        self.parts, self.linked = [], 0

    def leave(self, elements: list[tuple]) -> None:
        for tag, *_, ranges in elements:
            self.open_tags[tag] -= 1
            for held in ranges:
                held[1] = len(self.blocks)

    def close_down_to(self, depth: int) -> None:
        self.end_block()
        self.leave(self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            ended = CLOSED_BY_NEXT.get(tag, set()) | {"p"}
            if any(self.open_tags[t] for t in ended):
                for depth in range(len(self.open) - 1, 0, -1):
                    if self.open[depth][0] in ended:
                        self.close_down_to(depth)
                        break
                    if self.open[depth][0] in BLOCK_TAGS:
                        break
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        _, skipped, container, mark, _ = self.open[-1]
        ranges = []
        given = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        named = " ".join([given.get("class", ""), given.get("id", ""), given.get("role", "")]).lower()
        names = set(re.findall("[a-z]+", named))
        own_header = tag == "header" and self.open_tags["article"] > 0  # it holds the article's heading
        skipped = skipped or tag in SKIPPED_TAGS and not own_header or "hidden" in given
        if not skipped:
            means = frozenset().union(*map(furniture, named.split()))
            comment = not means.isdisjoint(COMMENT_NAMES)
            if tag == "article":  # one inside another may be a comment on it
                means = means & COMMENT_NAMES if self.open_tags["article"] else frozenset()
            if tag == "form" or means and tag not in ("html", "body", "main"):
                self.mark_around.append(mark)
                mark = len(self.comments)
                self.comments.append(comment)
                self.mark_inside.append([len(self.blocks), None])
                ranges.append(self.mark_inside[-1])
            if tag in ("h1", "main") or tag == "article" and not comment:
                self.landmarks.append(mark)
        if tag in CONTAINERS and not skipped:
            container = self.add_container(container, mark, tag, given.get("class", ""), names)
            ranges.append(self.inside[-1])
        self.open.append((tag, skipped, container, mark, ranges))
        self.open_tags[tag] += 1

    def add_container(self, around: int, mark: int, tag: str, classes: str, names: set[str]) -> int:
        kinds = sorted(set(re.sub(r"\d+", "0", classes.lower()).split()))
        part = f"/{'.'.join([tag, *kinds])}"
        above = self.paths[around]
        if len(above) > LONGEST_PATH:
            above = md5(above.encode()).hexdigest()
        self.paths.append(above + part)
        self.slashes.append(self.slashes[around] + part.count("/"))
        self.bonus.append(DEPTH * self.slashes[-1] + ARTICLE_TAG * (tag in ("article", "main")) + ARTICLE_NAME * bool(names & ARTICLE_NAMES))
        self.around.append(around)
        self.mark_of.append(mark)
        self.inside.append([len(self.blocks), None])
        return len(self.paths) - 1

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                if tag in BLOCK_TAGS:
                    self.close_down_to(depth)
                else:
                    self.leave([self.open[depth]])
                    del self.open[depth]
                return
            if tag not in BLOCK_TAGS and self.open[depth][0] in BLOCK_TAGS:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)
            if any(tag == "a" for tag, *_ in self.open[-3:]):
                self.linked += len(data)

    def add_up(self) -> None:
        """Running sums over the kept blocks: number, unlinked text, text, text in links outside headings, headings."""
        own = [
            (1, max(0, len(text) - 2 * linked), len(text), 0 if heading else linked, int(heading)) if kept else (0, 0, 0, 0, 0)
            for (text, linked, heading), kept in zip(self.blocks, self.kept)
        ]
        self.sums = [list(accumulate(values, initial=0)) for values in zip(*own)] or [[0]] * 5

    def held(self, blocks: list) -> tuple[int, ...]:
        """The sums over a range of blocks."""
        begin, end = blocks
        return tuple([values[end] - values[begin] for values in self.sums])

    def drop_furniture(self, comments: bool) -> None:
        """Leave out what is marked as reader comments, or as other furniture.

        An element with most of the page's unlinked text is the page itself,
        whatever its name says, if it holds a main heading or an article. If no
        such thing stands outside all marks, it need not hold one either, unless
        it is named for comments, which can be longer than what they are about.
        """
        if comments not in self.comments:
            return
        total = self.sums[1][-1]
        leading = set()
        for mark in self.landmarks:
            while mark >= 0 and mark not in leading:
                leading.add(mark)
                mark = self.mark_around[mark]
        if not comments and all(mark >= 0 for mark in self.landmarks):
            leading.update(range(len(self.comments)))
        dropped = [False] * len(self.comments)
        end = 0
        for k, blocks in enumerate(self.mark_inside):
            own = self.comments[k] == comments and not (k in leading and 2 * self.held(blocks)[1] > total)
            dropped[k] = own or self.mark_around[k] >= 0 and dropped[self.mark_around[k]]
            if own:
                end = max(end, blocks[0])
                self.kept[end : blocks[1]] = [False] * (blocks[1] - end)
                end = max(end, blocks[1])
        self.add_up()
        for k, mark in enumerate(self.mark_of):
            if mark >= 0 and dropped[mark]:
                self.paths[k], self.bonus[k] = "-", 0.0

    def scores(self) -> dict[str, float]:
        """For each path, the share of the page's unlinked text below it, and its bonus."""
        sizes: dict[str, int] = {}
        counts, plain = self.sums[:2]
        for path, blocks in zip(self.paths, self.inside):
            if counts[blocks[1]] > counts[blocks[0]]:
                sizes[path] = sizes.get(path, 0) + plain[blocks[1]] - plain[blocks[0]]
        total, bonus = max(1, self.sums[1][-1]), dict(zip(self.paths, self.bonus))
        return {path: size / total + bonus[path] * (size > 0) for path, size in sizes.items()}

    def text(self, path: str) -> str:
        """The article around the containers with this path, else around the page's own best one."""
        if path not in self.paths:
            scores = self.scores()
            path = max(scores, key=lambda p: (scores[p], p), default="")
        chosen = [k for k, own in enumerate(self.paths) if own == path]
        return "\n".join(self.blocks[i][0] for i in self.widened(chosen) if self.kept[i])

    def widened(self, chosen: list[int]) -> list[int]:
        """The blocks of the chosen containers with what else belongs to the article, such as a heading and a lead.

        Goes outwards from the container of all that is found, as long as this
        adds more plain text than links. The whole page is only taken for the
        sake of a main heading, as notices at its end are plain text too. An
        article element with a main heading and a main element are complete.
        """
        ranges = [self.inside[k] for k in chosen if self.held(self.inside[k])[0]]
        if not ranges:
            return []
        found = tuple(map(sum, zip(*map(self.held, ranges))))
        blocks = [i for a, b in ranges for i in range(a, b)]
        k = next(k for k in chosen if self.inside[k] is ranges[0])
        last = max(i for i in range(*ranges[-1]) if self.kept[i])
        while self.inside[k][1] <= last:
            k = self.around[k]
        while k >= 0:
            inside = self.held(self.inside[k])
            tag = self.paths[k].rpartition("/")[2].partition(".")[0]
            if inside[0] > found[0]:
                _, _, size, linked, headings = map(sub, inside, found)
                if 2 * linked > size or tag in ("", "body") and not headings:
                    break
                found, blocks = inside, range(*self.inside[k])
            if tag == "main" or tag == "article" and found[4]:
                break
            k = self.around[k]
        return blocks


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of each page's ``html``, found where its host keeps articles.

    Every page scores its containers by the share of text they hold. The scores
    of each path of tags and classes (digits in classes count as equal) are
    added up per host of ``url``, and the best path of the host is used for all
    of its pages; a page that lacks it falls back to its own best container.
    Text around it that belongs to the article, such as a heading, is added.

    Inside, menus, headers, footers, side bars, notices, adverts, forms,
    scripts, styles and reader comments are left out, but no element that holds
    the article itself. Character references are
    decoded, white space in a block becomes one space, and blocks are joined by
    a line feed. Returns the input's columns with ``text`` (replaced if there
    is one); it is empty for pages that are null or have no text.
    """

    @F.arrow_udf("array<struct<path: string, score: double>>")
    def votes(html: pa.Array) -> pa.Array:
        found = [[{"path": p, "score": s} for p, s in Page(h.as_py() or "").scores().items()] for h in html]
        return pa.array(found, pa.list_(pa.struct([("path", pa.string()), ("score", pa.float64())])))

    @F.arrow_udf("string")
    def text(html: pa.Array, path: pa.Array) -> pa.Array:
        return pa.array([Page(h.as_py() or "").text(p.as_py() or "?") for h, p in zip(html, path)], pa.string())

    winners = stored(
        pages.select(url_host(F.col("url")).alias("host"), F.explode(votes("html")).alias("vote"))
        .groupBy("host", "vote.path").agg(F.sum(F.round("vote.score", 6).cast("decimal(20,6)")).alias("score"))
        .groupBy("host").agg(F.max(F.struct("score", "path"))["path"].alias("path")),
        "article-paths",
    )
    whole = pages.select(F.struct("*").alias("row"))
    found = whole.join(winners, url_host(F.col("row.url")) == F.col("host"), "left").withColumn("text", text("row.html", "path"))
    return found.select(*(F.col(f"row.`{c}`") for c in pages.columns if c != "text"), "text")
