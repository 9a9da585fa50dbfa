"""Main text of web pages, without what their templates repeat.

Pages of a host come from a few templates, told apart by the outline of their
outer elements.  One page of the most common form is the template's wrapper.  All
others are aligned with it by simple tree matching, which finds the most elements
that two trees have in common, in order and below elements that match as well.
Elements that have the same text on nearly all pages belong to the template; those
that differ are slots.  A page's main text is all its slots outside menus, forms
and the like.  Where a template has too few different pages to tell, only menus,
forms and the like are left out.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Collection
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.operators.relational import broadcast_if_small
from retailflow.sources.lake import ensure_checkpoint_dir

#: Different pages that a template needs before what they share is taken to be part of it.
LEAST_PAGES = 4
#: Share of a template's pages that have an element with the same text in the same place, if it belongs to the template.
SHARED_BY = 0.9
#: Levels of elements that tell templates apart, and the elements that count.
OUTLINE_DEPTH = 4
CONTAINERS = {"html", "body", "div", "section", "main", "article"}
#: Elements nested deeper, or lists with more pairs of elements to compare, are told apart by their place alone.
MATCHED_DEPTH = 100
MATCHED_PAIRS = 1_000_000
LONGS = T.ArrayType(T.LongType())

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>|<[!?][^>]*+>""", re.DOTALL)
MARKS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
RAW = {"script", "style", "template", "noscript", "iframe", "svg", "title", "textarea", "object", "math"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that an opening tag of the same kind ends, and where to stop looking for them.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
SKIPPED_TAGS = {"head", "nav", "header", "footer", "aside", "form", "dialog", "menu", "button", "select"}
SKIPPED_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent disclaimer"
    " disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices pagination pager popup promo"
    " related replies search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Words of these that stand for what readers write, of which a page may hold more than of its article.
READERS = {"comment", "comments", "disqus", "replies"}
#: Elements that hold a page or its article, whatever their class says of the parts around it.
PAGE_TAGS = {"html", "body", "main", "article"}


class Node:
    """An element: its signature (tag and class, numbers evened out), whether it is never content, and its texts and elements in order."""

    __slots__ = ("sign", "tag", "skipped", "items")

    def __init__(self, sign: str, tag: str, skipped: bool):
        self.sign, self.tag, self.skipped, self.items = sign, tag, skipped, []


def parse_page(page: str | None) -> Node:
    """The page's tree of block elements; inline markup leaves only its text.  Broken markup never fails."""
    root = Node("", "", False)
    stack, at, page, named = [root], 0, page or "", []
    while match := TAG.search(page, at):
        _add_text(stack[-1], page[at : match.start()])
        at = match.end()
        if not (tag := match[2]):
            continue
        tag = tag.lower()
        if match[1]:
            _close(stack, {tag}, set())
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag in VOID:
            stack[-1].items.append(" ")
        else:
            names = [m.strip("\"'").lower() for m in MARKS.findall(match[3])] if match[3] else []
            own_header = tag == "header" and any(n.tag == "article" for n in stack)  # an article's title and introduction
            skipped = (tag in SKIPPED_TAGS and not own_header) or bool(match[3] and is_hidden(match[3]))
            words = {w for n in names for w in re.split(r"[^a-z0-9]+", n)} & SKIPPED_NAMES if names else ()
            by_name = bool(words) and not skipped and not own_header and tag not in PAGE_TAGS
            if tag not in BLOCKS and not skipped and not by_name:
                continue
            if tag in BLOCKS:
                _close(stack, {"p"}, {"table", "button"})
                if tag in CLOSES:
                    _close(stack, *CLOSES[tag])
            node = Node(re.sub(r"[0-9]+", "0", ".".join([tag, *names[:1]])), tag, skipped)
            stack[-1].items.append(node)
            stack.append(node)
            if by_name:
                named.append((node, bool(words & READERS)))
    _add_text(stack[-1], page[at:])
    if named:
        _skip_small(root, named)
    return root


def is_hidden(attributes: str) -> bool:
    """Whether a tag has the attribute ``hidden`` or a style that takes it off the page; other values don't matter."""
    lowered = attributes.lower()
    if "hidden" not in lowered and "display" not in lowered:
        return False
    return any(name.lower() == "hidden" or (name.lower() == "style" and NOT_SHOWN.search(value)) for name, value in ATTRIBUTE.findall(attributes))


def _skip_small(root: Node, named: list[tuple[Node, bool]]) -> None:
    """Skip elements whose class names a part around the article, but not those that hold the page's text.

    Such a class may also tell of a layout, as in ``with-sidebar``.  An element
    holds the page's text if it has nearly all of it, or most of it and the
    page's heading, ``main`` or ``article`` element.  Readers' comments may be
    longer than the article, so of them only the second counts.
    """
    order, parents = [root], [0]
    for at, node in enumerate(order):
        inner = [i for i in node.items if isinstance(i, Node) and not i.skipped]
        order += inner
        parents += [at] * len(inner)
    sizes = [sum(len(i.strip()) for i in node.items if isinstance(i, str)) for node in order]
    heads = [node.tag in {"h1", "main", "article"} for node in order]
    for at in range(len(order) - 1, 0, -1):
        sizes[parents[at]] += sizes[at]
        heads[parents[at]] |= heads[at]
    held = {id(node): (head, size > (0.5 if head else 0.9) * sizes[0]) for node, size, head in zip(order, sizes, heads)}
    for node, readers in named:
        head, most = held.get(id(node), (False, False))
        node.skipped = not most or (readers and not head)


def _add_text(node: Node, text: str) -> None:
    if text:
        node.items.append(html.unescape(text) if "&" in text else text)


def _close(stack: list[Node], tags: set[str], stops: set[str]) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            del stack[depth:]
            return
        if stack[depth].tag in stops:
            return


def blocks(root: Node) -> tuple[list[int], list[str]]:
    """The texts of a page's blocks in order, white space evened out, each with the number of the element that holds it.

    Elements are numbered from the root in page order, without those that are never content.
    """
    holders, found, open_text, seen = [], [], [], 1

    def end_block(number: int) -> None:
        if text := " ".join("".join(open_text).split()):
            holders.append(number)
            found.append(text)
        open_text.clear()

    work = [(iter(root.items), 0)]
    while work:
        items, number = work[-1]
        for item in items:
            if isinstance(item, str):
                open_text.append(item)
            elif not item.skipped:
                end_block(number)
                work.append((iter(item.items), seen))
                seen += 1
                break
        else:
            end_block(number)
            work.pop()
    return holders, found


def outline(node: Node, depth: int = 0) -> str:
    """The outer elements of a page, down to its article; of neighbours that look alike only the first."""
    inner: list[str] = []
    if depth < OUTLINE_DEPTH and node.tag not in {"main", "article"}:
        for item in node.items:
            if isinstance(item, Node) and item.tag in CONTAINERS and not item.skipped:
                if (part := outline(item, depth + 1)) not in inner[-1:]:
                    inner.append(part)
    return f"{node.sign}({' '.join(inner)})"


def elements(root: Node) -> list[int]:
    """Three numbers for each element as numbered by :func:`blocks`: depth, hash of its signature, hash of its own text or 0."""
    found, work = [], [(root, 0)]
    while work:
        node, depth = work.pop()
        text = " ".join("".join(i for i in node.items if isinstance(i, str)).split())
        found += (depth, zlib.crc32(node.sign.encode("utf-8", "replace")), _hash(text) if text else 0)
        work += [(i, depth + 1) for i in reversed(node.items) if isinstance(i, Node) and not i.skipped]
    return found


class Tree:
    """A page's :func:`elements` as a tree; ``places`` are hashes of the signatures from the root to each element."""

    def __init__(self, numbers: list[int]):
        self.signs, self.texts = numbers[1::3], numbers[2::3]
        self.parents, self.places, path = [], [], []
        for depth, sign in zip(numbers[::3], self.signs):
            del path[depth:]
            self.parents.append(path[-1] if path else -1)
            self.places.append(hash((self.places[path[-1]] if path else 0, sign)))
            path.append(len(self.parents) - 1)

    def branches(self, texts: set[int]) -> dict[int, list[int]]:
        """The elements inside each element, without those that hold none of ``texts``."""
        inner: dict[int, list[int]] = {}
        for number in range(len(self.signs) - 1, 0, -1):
            if number in inner or self.texts[number] in texts:
                inner.setdefault(self.parents[number], []).append(number)
        return {number: found[::-1] for number, found in inner.items()}


def match_trees(page: Tree, wrapper: Tree) -> dict[int, int]:
    """Simple tree matching: elements of ``page`` with their counterparts in ``wrapper``.

    Elements match in order, if their signatures are equal and their parents
    match.  Of all such matchings one with the most elements is taken, where
    equal texts count double.  Branches without a text that both pages have
    hold only slots and are left out.
    """
    both = set(page.texts).intersection(wrapper.texts) - {0}
    ours, theirs = page.branches(both), wrapper.branches(both)
    pairs_below: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def size(a: int, b: int, depth: int) -> int:
        own = 2 if page.texts[a] == wrapper.texts[b] != 0 else 1
        xs, ys = ours.get(a, ()), theirs.get(b, ())
        if not xs or not ys or depth == MATCHED_DEPTH or len(xs) * len(ys) > MATCHED_PAIRS:
            return own
        rows = [[0] * (len(ys) + 1)]
        for x in xs:
            last, row = rows[-1], [0]
            for j, y in enumerate(ys):
                found = last[j] + size(x, y, depth + 1) if page.signs[x] == wrapper.signs[y] else 0
                row.append(max(row[j], last[j + 1], found))
            rows.append(row)
        i, j, pairs = len(xs), len(ys), []
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((xs[i], ys[j]))
        pairs_below[a, b] = pairs
        return own + rows[-1][-1]

    size(0, 0, 0)
    matched, work = {}, [(0, 0)]
    while work:
        a, b = work.pop()
        matched[a] = b
        work += pairs_below.get((a, b), ())
    return matched


def marks(page: list[int], wrapper: list[int]) -> list[int]:
    """For each element a hash of its text and its counterpart in the wrapper; 0 without text.

    A text that the wrapper doesn't have there is marked with the element's
    place, as one page may lack what all others of its template have.
    """
    ours, theirs = Tree(page), Tree(wrapper)
    matched = match_trees(ours, theirs)
    found = []
    for number, text in enumerate(ours.texts):
        other = matched.get(number, -1)
        place = other if other >= 0 and theirs.texts[other] == text else ours.places[number]
        found.append(hash((place, text)) if text else 0)
    return found


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def main_text(page: str | None) -> str:
    """The main text of a page whose template isn't known, its blocks joined by empty lines; empty if it has none."""
    return "\n\n".join(blocks(parse_page(page))[1])


def without_template(tree: list[int], holders: list[int], texts: list[str], wrapper: list[int], constant: Collection[int]) -> str:
    """A page's blocks without those of its template.  A page that has no others keeps them."""
    fixed = {number for number, mark in enumerate(marks(tree, wrapper)) if mark in constant} if constant else ()
    return "\n\n".join([text for holder, text in zip(holders, texts) if holder not in fixed] or texts)


@F.pandas_udf(T.StructType().add("template", T.LongType()).add("form", T.LongType()).add("tree", LONGS))
def _aligned_parts(pages: pd.Series) -> pd.DataFrame:
    roots = [parse_page(p) for p in pages]
    trees = [elements(r) for r in roots]
    forms = [hash((*t[::3], *t[1::3])) for t in trees]
    return pd.DataFrame({"template": [_hash(outline(r)) for r in roots], "form": forms, "tree": trees})


@F.pandas_udf(T.StructType().add("template", T.LongType()).add("tree", LONGS).add("holders", LONGS).add("texts", T.ArrayType(T.StringType())))
def _page_parts(pages: pd.Series) -> pd.DataFrame:
    roots = [parse_page(p) for p in pages]
    found = [(_hash(outline(r)), elements(r), *blocks(r)) for r in roots]
    return pd.DataFrame(found, columns=["template", "tree", "holders", "texts"])


@F.pandas_udf(LONGS)
def _marks(trees: pd.Series, wrappers: pd.Series) -> pd.Series:
    return pd.Series([sorted({*marks(t.tolist(), w.tolist())} - {0}) for t, w in zip(trees, wrappers)], dtype=object)


@F.pandas_udf(T.StringType())
def _slots(trees: pd.Series, holders: pd.Series, texts: pd.Series, wrappers: pd.Series, constants: pd.Series) -> pd.Series:
    rows = zip(trees, holders, texts, wrappers, constants)
    return pd.Series([without_template(t.tolist(), h.tolist(), x.tolist(), w.tolist(), set(c.tolist())) for t, h, x, w, c in rows], dtype=object)


def learn_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host, template, wrapper, constant``: a page that stands for each template, and marks of what nearly all its pages share.

    Pages with the same texts count once, so copies of one page don't make its article a template.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    group = ["host", "template"]
    parts = pages.filter(F.col(html_col).isNotNull()).select(host_of(url_col).alias("host"), _aligned_parts(html_col).alias("p")).select("host", "p.*")
    different = parts.withColumn("texts", F.xxhash64("tree")).dropDuplicates([*group, "texts"]).checkpoint()
    forms = different.groupBy(*group, "form").agg(F.count(F.lit(1)).alias("n"), F.min("tree").alias("tree"))
    wrappers = forms.groupBy(group).agg(
        F.sum("n").alias("pages"), F.max_by("tree", F.struct("n", -F.size("tree"), "form")).alias("wrapper")
    ).filter(F.col("pages") >= LEAST_PAGES)
    wrappers = broadcast_if_small(wrappers, F.size("wrapper") * 8 + 100)
    marked = different.join(wrappers, group).select(*group, "pages", F.explode(_marks("tree", "wrapper")).alias("mark"))
    shared = marked.groupBy(*group, "mark").agg(F.count(F.lit(1)).alias("n"), F.first("pages").alias("pages"))
    constants = shared.filter(F.col("n") >= F.col("pages") * SHARED_BY).groupBy(group).agg(F.collect_list("mark").alias("constant"))
    return constants.join(wrappers, group).select(*group, "wrapper", "constant")


def host_of(url_col: str):
    """The host of an address in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``id_col``, ``url_col``, ``text`` and ``n_chars``.

    Pages without an address or host count as one host.  A null page, or one
    without content, has an empty text.
    """
    wrappers = broadcast_if_small(learn_wrappers(pages, url_col, html_col), (F.size("wrapper") + F.size("constant")) * 8 + 100)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host_of(url_col).alias("host"), _page_parts(html_col).alias("p"))
    joined = rows.select("id", "url", "host", "p.*").join(wrappers, ["host", "template"], "left")
    none = F.array().cast("array<bigint>")
    slots = _slots("tree", "holders", "texts", F.coalesce("wrapper", none), F.coalesce("constant", none))
    return joined.select(F.col("id").alias(id_col), F.col("url").alias(url_col), slots.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
