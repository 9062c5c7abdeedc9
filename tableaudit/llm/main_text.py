"""Main text of web pages by wrapper induction: pages of one host are aligned, what stays the
same is template, what varies is content."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Pages of one host that share a template; a host with more has several groups.
GROUP_PAGES = 64
#: Hosts with more than this share of all pages are spread over several tasks.
BUSY_SHARE = 1 / 10_000
#: Elements nested deeper than this count as part of the element around them.
DEEPEST = 150

_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
              "strong sub sup time tt u var".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_NEVER = set("script style noscript template head title nav footer aside button select textarea iframe "
             "svg object canvas menu dialog audio video".split())
#: Words in class, id or role that name page furniture, or an element around the article.
_FURNITURE = set("ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
                 "consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
                 "notice notification outbrain pager pagination popup promo promoted related replies respond "
                 "search share sharing sidebar signup skyscraper social sponsor sponsored subscribe taboola "
                 "toolbar widget".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_HOLDS = set("ul ol dl table tbody thead select article section div main body".split())
_WORD = re.compile(r"[a-z]+")
_HEADING = re.compile(r"h[1-6]\b")


class Slot:
    """A place in a page's or template's tree; neighbouring elements of one kind share it."""

    __slots__ = ("label", "children", "dropped", "article", "named", "texts")

    def __init__(self, label: str, dropped: bool = False, article: bool = False, named: bool = False):
        self.label, self.dropped, self.article, self.named = label, dropped, article, named
        self.children: list[Slot] = []
        self.texts: set[int] = set()


class Page(HTMLParser):
    """The slots of a page and its blocks of text: [slot, text pieces]."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Slot("")
        self.stack = [("", self.root)]
        self.blocks: list[list] = []
        self.fresh = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower() if attrs else ""
        words = set(_WORD.findall(names)) if names else set()
        furniture = not words.isdisjoint(_FURNITURE)
        if tag in _VOID:
            self.fresh = self.fresh or tag == "hr"
            return
        if tag in _INLINE and not furniture:
            return
        if tag not in _INLINE:
            self._imply(tag)
            self.fresh = True
        above = self.stack[-1][1]
        if len(self.stack) > DEEPEST:
            self.stack.append((tag, above))
            return
        label = tag + "." + " ".join(sorted(words)) if words else tag
        if above.children and above.children[-1].label == label:
            slot = above.children[-1]
        else:
            article = above.article or tag in ("article", "main") or "main" == names
            head = tag == "header" and not above.article
            named = tag == "form" or (furniture and tag not in ("body", "html", "article", "main"))
            slot = Slot(label, above.dropped or tag in _NEVER or head, article, named)
            above.children.append(slot)
        self.stack.append((tag, slot))

    def _imply(self, tag):
        """Close what this tag ends without saying so."""
        if self.stack[-1][0] == "p":
            self.stack.pop()
        closes = _CLOSES.get(tag)
        if closes:
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i][0] in closes:
                    del self.stack[i:]
                elif self.stack[i][0] in _HOLDS:
                    break

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                break
        if tag not in _INLINE:
            self.fresh = True

    def handle_data(self, data):
        slot = self.stack[-1][1]
        if slot.dropped:
            return
        if self.fresh or self.blocks[-1][0] is not slot:
            if not data.strip():
                return
            self.blocks.append([slot, [data]])
            self.fresh = False
        else:
            self.blocks[-1][1].append(data)


def _same(a: Slot, b: Slot) -> bool:
    return a.label == b.label and len(a.children) == len(b.children) and all(map(_same, a.children, b.children))


def _match(a: Slot, b: Slot, found: dict) -> int:
    """Simple tree matching: most slots of two trees that pair up in order, below equal labels.

    `found` gets the paired children of each two slots compared. Children that are the same at
    the beginning and the end always pair up, so only those between them need a table.
    """
    if a.label != b.label:
        return 0
    m, n, first = len(a.children), len(b.children), 0
    while first < min(m, n) and _same(a.children[first], b.children[first]):
        first += 1
    while min(m, n) > first and _same(a.children[m - 1], b.children[n - 1]):
        m, n = m - 1, n - 1
    pairs = {**dict(enumerate(a.children[:first])), **dict(enumerate(a.children[m:], n))}
    size = 1 + sum(sum(1 for _ in _walk(slot)) for slot in pairs.values())
    left, right = a.children[first:m], b.children[first:n]
    weight = [[_match(x, y, found) for y in right] for x in left]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, row in enumerate(weight):
        for j, w in enumerate(row):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + w)
    i, j = len(left), len(right)
    size += best[i][j]
    while i and j:
        w = weight[i - 1][j - 1]
        if w and best[i][j] == best[i - 1][j - 1] + w:
            pairs[first + j - 1] = left[i - 1]
            i, j = i - 1, j - 1
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    found[id(a), id(b)] = pairs
    return size


def align(template: Slot, page: Slot, found: dict, pairs: dict) -> None:
    """Pair the page's slots with the template's; slots the template lacks are added to it."""
    pairs[id(page)] = template
    # Trees that were not compared child by child are the same.
    at = found.get((id(template), id(page)), dict(enumerate(template.children)))
    last = -1
    for k, child in enumerate(page.children):
        if k not in at:
            at[k] = Slot(child.label, child.dropped, child.article)
            template.children.insert(last + 1, at[k])
        last = template.children.index(at[k], last + 1)
        align(at[k], child, found, pairs)


def _shape(slot: Slot) -> tuple:
    return (slot.label, *map(_shape, slot.children))


def _walk(slot: Slot) -> Iterator[Slot]:
    yield slot
    for child in slot.children:
        yield from _walk(child)


def _varies(pages: list[dict[int, list]]) -> bool:
    """Whether a slot has different texts among these pages, given as {slot: text pieces}."""
    first: dict[int, list] = {}
    return any(first.setdefault(slot, pieces) != pieces for page in pages for slot, pieces in page.items())


def _inner_headings(blocks: list[list], steady: list[bool]) -> set[int]:
    """Numbers of constant blocks that are headings between varying text of an article.

    Pages of one kind share such headings: every recipe has its "Ingredients".
    """
    out, waiting, begun = set(), [], False
    for n, ((slot, _), same) in enumerate(zip(blocks, steady)):
        if not same and slot.article:
            out.update(waiting)
            waiting, begun = [], True
        elif same and begun and slot.article and _HEADING.match(slot.label):
            waiting.append(n)
        else:
            waiting = []
    return out


def _furniture(top: Slot, sizes: dict[int, int]) -> set[int]:
    """Slots below `top` in elements named as furniture, but for those that hold the article.

    `sizes` has the length of each slot's text without template. A named element holds the
    article if next to nothing stands outside such elements, or less than in its own <article>.
    """
    own, articles, named, below = 0, False, [], [top]
    while below:
        slot = below.pop()
        if slot.named and slot is not top:
            inside = [s for s in _walk(slot) if id(s) in sizes]
            named.append((slot, sum(sizes[id(s)] for s in inside), not slot.article and any(s.article for s in inside)))
            continue
        own += sizes.get(id(slot), 0)
        articles = articles or (slot.article and id(slot) in sizes)
        below += slot.children
    most, out = max((size for _, size, _ in named), default=0), set()
    for slot, size, article in named:
        if (slot.article or not articles) and size > (own if article else 4 * own) and (article or 4 * size >= most):
            out |= _furniture(slot, sizes)
        else:
            out |= {id(s) for s in _walk(slot)}
    return out


def main_texts(htmls: list[str]) -> list[str]:
    """Main text of each page of one host.

    A slot is template if at least three different pages have it, always with the same text,
    while another slot's text varies among these pages; everything else outside page furniture
    is content, and so are constant headings between the varying blocks of an article. If the pages mark an article, only text within it counts.
    """
    pages = [Page(html) for html in htmls]
    template, known = Slot(""), {}
    places: list[dict] = []
    for page in pages:
        shape = _shape(page.root)
        if shape not in known:
            found: dict = {}
            _match(template, page.root, found)
            pairs: dict = {}
            align(template, page.root, found, pairs)
            known[shape] = [pairs[id(s)] for s in _walk(page.root)]
        places.append({id(s): t for s, t in zip(_walk(page.root), known[shape])})
    seen: set[int] = set()
    having: dict[int, list] = {}
    for page, place in zip(pages, places):
        texts: dict[int, list] = {}
        for slot, pieces in page.blocks:
            texts.setdefault(id(place[id(slot)]), []).extend(pieces)
        whole = hash(tuple((k, tuple(v)) for k, v in texts.items()))
        if whole in seen:
            continue
        seen.add(whole)
        for slot in {id(t): t for t in place.values()}.values():
            if id(slot) in texts:
                slot.texts.add(hash(tuple(texts[id(slot)])))
                having.setdefault(id(slot), []).append(texts)
    varied: dict[tuple, bool] = {}
    steady = set()
    for slot in _walk(template):
        alike = having.get(id(slot), [])
        if len(alike) >= 3 and len(slot.texts) == 1:
            group = tuple(map(id, alike))
            if group not in varied:
                varied[group] = _varies(alike)
            if varied[group]:
                steady.add(id(slot))
    out = []
    for page, place in zip(pages, places):
        same = [id(place[id(slot)]) in steady for slot, _ in page.blocks]
        inner = _inner_headings(page.blocks, same)
        kept = [(slot, " ".join("".join(pieces).split())) for n, (slot, pieces) in enumerate(page.blocks) if not same[n] or n in inner]
        sizes: dict[int, int] = {}
        for slot, text in kept:
            sizes[id(slot)] = sizes.get(id(slot), 0) + len(text)
        furniture = _furniture(page.root, sizes)
        kept = [x for x in kept if id(x[0]) not in furniture]
        if any(slot.article for slot, _ in kept):
            kept = [x for x in kept if x[0].article]
        out.append("\n\n".join(text for _, text in kept if text))
    return out


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pages arrive sorted by host; each run of a host's pages is aligned in groups.

    A group is only cut off while a full one remains, and the last pages are halved if they are
    too many for one, so that no group is left with a few pages.
    """
    rest: list[tuple] = []

    def done(rows: list[tuple]) -> pd.DataFrame:
        texts = main_texts([r[3] for r in rows])
        return pd.DataFrame({"id": [r[1] for r in rows], "url": [r[2] for r in rows], "text": texts}).astype({"id": "Int64"})

    def last(rows: list[tuple]) -> list[pd.DataFrame]:
        half = len(rows) // 2 if len(rows) > GROUP_PAGES else 0
        return [done(part) for part in (rows[:half], rows[half:]) if part]

    for batch in batches:
        out = []
        for row in batch[["site", "id", "url", "html"]].itertuples(index=False, name=None):
            if rest and rest[0][0] != row[0]:
                out += last(rest)
                rest = []
            elif len(rest) == 2 * GROUP_PAGES:
                out.append(done(rest[:GROUP_PAGES]))
                rest = rest[GROUP_PAGES:]
            rest.append(row)
        if out:
            yield pd.concat(out)
    if rest:
        yield pd.concat(last(rest))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) of every page: its article without page furniture.

    Blocks stand in page order with an empty line between them; white space within a block is
    one space. Null and empty pages give an empty text; pages without a url share one group.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"), host.alias("host"))
    n = pages.count()
    share = max(GROUP_PAGES, int(n * BUSY_SHARE))
    # At most 1 / BUSY_SHARE hosts can be this busy, so the list always fits a task.
    busy = rows.groupBy("host").count().filter(F.col("count") > share)
    part = F.pmod(F.xxhash64("id", "url"), F.ceil(F.coalesce("count", F.lit(1)) / share))
    return (rows.join(F.broadcast(busy), "host", "left").withColumn("site", F.concat_ws("#", "host", part))
            .drop("count", "host").repartition("site").sortWithinPartitions("site", "id")
            .mapInPandas(_extract, "id long, url string, text string")
            .withColumnRenamed("id", id_col).withColumnRenamed("url", url_col))
