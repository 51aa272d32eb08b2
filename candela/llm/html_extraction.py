"""Main text of web pages by scoring the element tree.

Paragraphs earn points for length and commas and pass them to the elements
above them, less the further up; an element's points are discounted by the share
of its text that lies in links. The article or main element around the best one is
the article. On a page without either, everything around the best element belongs to
it that is neither an aside nor mostly links.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.worker_code import ship_package_code

#: Elements that never hold article text.
DROPPED_TAGS = frozenset(
    "script style noscript template head title svg canvas iframe object nav footer aside form button select textarea "
    "dialog menu".split()
)
#: Names in an element's class, id or role that mark it as something beside the article.
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer header masthead comment comments disqus respond cookie cookies consent "
    "notice notices gdpr popup modal overlay newsletter subscribe signup login share sharing social related "
    "recommended search complementary contentinfo alert toolbar pagination adsbygoogle".split()
)
#: Words that say what an element has or is about, not what it is: "has-sidebar" is no sidebar.
DESCRIBING_WORDS = frozenset("has have with without no not hide show category tag topic about format".split())
#: Words that may follow the one that says what an element is: "comments-area" holds comments.
PLAIN_WORDS = frozenset(
    "site global main primary secondary top bottom left right wrapper wrap container inner outer area list box block section "
    "widget widgets bar button buttons link links icons item items slot unit panel posts articles stories content mobile desktop".split()
)
#: Dropped elements with these tags or names never hold the article, however long they are.
NEVER_ARTICLE = (DROPPED_TAGS - {"form"}) | frozenset(
    "comment comments disqus respond cookie cookies consent gdpr newsletter subscribe share sharing".split()
)
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be missing: a new one of the listed kinds closes an open one.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
SCOPES = frozenset("ul ol dl table div section article main body td th blockquote".split())
RAW = frozenset({"script", "style", "textarea", "title", "noscript", "iframe"})
PARAGRAPHS = frozenset({"p", "pre", "blockquote", "td", "li", "dd"})

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*+>|[^>]*(?:>|\Z))", re.DOTALL
)
_ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_WORDS = re.compile(r"[^\W\d_]{2,}")
#: Names such as "commentlist", and the first word of each.
_RUN_TOGETHER = {name + word: name for name in sorted(DROPPED_NAMES) if len(name) > 3 for word in sorted(PLAIN_WORDS)}


class Node:
    __slots__ = ("children", "dropped", "in_article", "links", "parent", "score", "size", "tag")

    def __init__(self, tag: str, parent: "Node | None", dropped: str = ""):
        #: ``dropped`` is the tag or name that sets the element apart, ``in_article`` the tag of the article around it.
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.in_article: str = tag if tag in ("article", "main") else parent.in_article if parent else ""
        self.children: list[Node | str] = []
        self.score, self.size, self.links = 0.0, 0, 0


def _aside_name(value: str, in_article: str) -> str:
    """The name in a class, id or role that marks an aside: its last word that isn't a plain one."""
    for name in value.split():
        words = _WORDS.findall(name)
        if DESCRIBING_WORDS.intersection(words):
            continue
        last = next((w for w in reversed(words) if w not in PLAIN_WORDS), "")
        mark = last if last in DROPPED_NAMES else _RUN_TOGETHER.get(last)
        if mark and not (in_article and mark == "header"):
            return mark
    return ""


def _aside(tag: str, attributes: str, in_article: str) -> str:
    """The tag or name that sets an element apart from the article, if any.

    An article is never set apart by its names, unless it lies in another one, as comments do.
    """
    if tag in DROPPED_TAGS or (tag == "header" and not in_article):
        return tag
    if tag in ("html", "body", "main") or len(attributes) < 4:
        return ""
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return "hidden"
        if name == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                return "hidden"
        elif name in ("class", "id", "role") and (tag != "article" or in_article == "article"):
            if found := _aside_name(value, in_article):
                return found
    return ""


def parse(html: str) -> Node:
    """The element tree of a page; unclosed and stray tags are tolerated."""
    root = here = Node("html", None)
    open_: Counter[str] = Counter()

    def leave(node: Node) -> Node:
        """End all elements up to ``node``."""
        at = here
        while at is not node:
            open_[at.tag] -= 1
            at = at.parent
        open_[node.tag] -= 1
        return node.parent

    at = 0
    while at < len(html):
        m = _MARKUP.search(html, at)
        text = html[at : m.start() if m else len(html)]
        if text:
            here.children.append(unescape(text))
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if open_[tag]:
                up = here
                while up.tag != tag:
                    up = up.parent
                here = leave(up)
            continue
        if tag in ("html", "body"):
            continue
        closes = CLOSED_BY.get(tag, {"p"} if tag in BLOCKS else set())
        closes = {c for c in closes if open_[c]}
        up = here
        while closes and up.parent and up.tag not in closes and (up.tag not in SCOPES):
            up = up.parent
        if up.tag in closes:
            here = leave(up)
        if tag in VOID:
            here.children.append(Node(tag, here))
            continue
        node = Node(tag, here, _aside(tag, m[3], here.in_article))
        here.children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif not m[3].endswith("/>") or tag in BLOCKS:
            here = node
            open_[tag] += 1
    return root


def _shown(root: Node) -> list[Node]:
    """All elements outside dropped ones, parents first."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        found.append(node)
        todo += [c for c in node.children if isinstance(c, Node) and not c.dropped]
    return found


def _restore_article(root: Node) -> None:
    """Take back what was dropped but holds most of the text outside links.

    That is most of the text of its article, or of the page if no article is shown.
    """
    nodes, todo = [], [root]
    while todo:
        node = todo.pop()
        nodes.append(node)
        todo += [c for c in node.children if isinstance(c, Node) and c.dropped not in NEVER_ARTICLE]
    if not any(n.dropped for n in nodes):
        return
    prose: dict[Node, int] = {}
    with_article = set()
    for node in reversed(nodes):
        below = [c for c in node.children if isinstance(c, Node) and c in prose]
        own = sum(len(c.strip()) for c in node.children if isinstance(c, str))
        prose[node] = 0 if node.tag == "a" else own + sum(prose[c] for c in below)
        if any(not c.dropped and (c in with_article or (c.tag in ("article", "main") and prose[c])) for c in below):
            with_article.add(node)
    scope = {root: prose[root]}
    for node in nodes:
        if node.parent:
            scope[node] = prose[node] if node.tag in ("article", "main") else scope[node.parent]
            if node.dropped and node.parent not in with_article and 2 * prose[node] > scope[node.parent]:
                node.dropped = ""


def _without_asides(root: Node) -> list[Node]:
    """The elements left to score. If names alone hide the only article, they are ignored."""
    _restore_article(root)
    shown = _shown(root)
    if any(n.in_article for n in shown):
        return shown
    todo, hidden = [root], False
    while todo:
        node = todo.pop()
        if node.tag in ("article", "main") and not node.dropped:
            up = node.parent
            while up:
                if up.tag in ("div", "section", "form"):
                    hidden, up.dropped = hidden or bool(up.dropped), ""
                up = up.parent
        todo += [c for c in node.children if isinstance(c, Node)]
    return _shown(root) if hidden else shown


def _container(root: Node) -> list[Node | str | None]:
    """The best element, widened to its article, or to all that makes up the article."""
    nodes = _without_asides(root)
    commas: dict[int, int] = {}
    for node in reversed(nodes):
        own = "".join(c for c in node.children if isinstance(c, str))
        below = [c for c in node.children if isinstance(c, Node) and not c.dropped]
        node.size = len(own.strip()) + sum(c.size for c in below)
        node.links = node.size if node.tag == "a" else sum(c.links for c in below)
        inline = [c for c in below if c.tag not in BLOCKS]
        commas[id(node)] = own.count(",") + sum(commas[id(c)] for c in inline)
        if node.tag in PARAGRAPHS or (node.tag == "div" and own.strip()):
            points = 1 + commas[id(node)] + min(node.size / 100, 3) if node.size else 0
            up, share = node.parent, 1.0
            while up and share > 0.2:
                up.score += points * share
                up, share = up.parent, share / 2
    weigh = lambda n: n.score * (1 - n.links / n.size) if n.size else 0.0
    best = max(nodes, key=weigh)
    if not weigh(best):
        best = next((n for n in nodes if n.tag in ("article", "main")), root)
    up = best
    while up:
        if up.tag in ("article", "main"):
            return [up]
        up = up.parent
    return _with_surroundings(best, weigh)


def _with_surroundings(best: Node, weigh: Callable[[Node], float]) -> list[Node | str | None]:
    """``best`` and all around it, up to the page, that is not mostly links; None ends a block.

    Text and inline elements between two blocks are judged together. A block with many
    links stays if it scores at least a fifth of ``best``.
    """
    floor = max(5.0, weigh(best) / 5)

    def kept(children: list[Node | str]) -> list[Node | str | None]:
        found, run = [], []
        for child in [*children, None]:
            if isinstance(child, str) or (child and child.tag not in BLOCKS):
                run.append(child)
                continue
            nodes = [c for c in run if isinstance(c, Node) and not c.dropped]
            size = sum(len(c.strip()) for c in run if isinstance(c, str)) + sum(c.size for c in nodes)
            if 2 * sum(c.links for c in nodes) < size or any(weigh(c) >= floor for c in nodes):
                found += run
            run = []
            if child and not child.dropped and (2 * child.links < child.size or weigh(child) >= floor):
                found.append(child)
            elif child:
                found.append(None)
        return found

    while best.parent and best.tag not in BLOCKS:
        best = best.parent
    before, after, node = [], [], best
    while node.parent:
        at = next(i for i, c in enumerate(node.parent.children) if c is node)
        before += reversed(kept(node.parent.children[:at]))
        after += kept(node.parent.children[at + 1 :])
        node = node.parent
        if node.tag in BLOCKS:
            before.append(None)
            after.append(None)
    return [*reversed(before), best, *after]


def main_text(html: str) -> str:
    """Blocks of the article, one a line; white space inside a block is one space."""
    blocks, run = [], []

    def end_block():
        if text := " ".join("".join(run).split()):
            blocks.append(text)
        run.clear()

    todo: list[Node | str | None] = list(reversed(_container(parse(html))))
    while todo:
        item = todo.pop()
        if item is None:
            end_block()
        elif isinstance(item, str):
            run.append(item)
        elif item.tag == "br":
            run.append(" ")
        elif not item.dropped:
            if item.tag in BLOCKS:
                end_block()
                todo.append(None)
            todo += reversed(item.children)
    end_block()
    return "\n".join(blocks)


def extract_articles(pages: DataFrame) -> DataFrame:
    """One row per page with the article's ``text`` and its length in code points.

    A null or empty page, or one without an article, has an empty text. Repeated
    pages are read once each; columns other than ``page_id, url, html`` are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py() or "") for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    ship_package_code()
    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    out = pages.select("page_id", "url", F.col("html").cast("string")).mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    )
    return out.withColumn("n_chars", F.char_length("text").cast("long"))
