"""The main text of web pages, by scoring the page's tree.

Every paragraph passes points for its length and commas to its parent and, in
part, to the ancestors above. A container's points are discounted by the share
of its text that lies in links. The best container and those of its siblings
that score well enough make up the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

# elements that are never main text
DROPPED = frozenset("""script style noscript template iframe button select option textarea
    input svg canvas object embed audio video map head title""".split())
# elements that are no main text unless they wrap it, as those with a name in ASIDE
DOUBTFUL = frozenset("nav footer aside form dialog menu".split())
# elements whose content is no markup
RAW = frozenset("script style textarea title iframe noscript xmp".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby
    s samp small span strike strong sub sup time tt u var wbr""".split())
# start tags that end an open element of the given kinds, up to the nearest of the walls
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
          "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
# words in a class or id that mark notices, adverts and reader comments in any company
ASIDE = re.compile(r"advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|gdpr|login|newsletter|outbrain|pagination|signup|sponsor\w*|subscribe|taboola", re.I)
# words that mark menus and the like unless a word of another kind stands beside them, as in "social-care"
MAYBE_ASIDE = re.compile(r"ads?|banner|footer|masthead|menu|modal|nav|navbar|navigation|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|toolbar|widget", re.I)
LAYOUT = re.compile(r"""\d*|area|article|articles|bar|block|body|bottom|box|buttons?|col|container|content|first|global|has|header|icons?|inner|is|items?|js|last|left|links?|list|main
    |module|outer|page|panel|post|posts|primary|right|row|secondary|section|site|slot|stories|sub|text|top|unit|wrap|wrapper""", re.X | re.I)
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?][^>]*>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PREFERRED = {"article": 25, "main": 25}
SIBLING_SHARE = 0.2
PARAGRAPH = 80  # characters from which a block counts as a paragraph whatever element holds it
WRAPPER_SHARE = 2 / 3
LINKED_SHARE = 0.25
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SENTENCE_END = re.compile(r"""[.!?:\u2026\u3002\uff01\uff1f\u061f\u06d4\u0964]["'\u201d\u2019\u00bb)]*$""")


class Node:
    """A block element; inline elements are part of the block around them."""

    __slots__ = ("tag", "parent", "dropped", "points", "length", "linked", "order", "doubtful", "named", "prose", "in_article")

    def __init__(self, tag, parent, dropped, order, named=0):
        self.tag, self.parent, self.dropped, self.order, self.named = tag, parent, dropped, order, named
        self.points, self.length, self.linked, self.prose = float(PREFERRED.get(tag, 0)), 0, 0, 0
        self.in_article = parent is not None and (parent.in_article or parent.tag in PREFERRED)
        self.doubtful = not self.in_article if tag == "header" else tag in DOUBTFUL or named == 2 and tag not in ("html", "body", *PREFERRED)


def aside_name(attributes: str) -> int:
    """Whether classes, ids and roles name an aside: 2 if clearly, 1 if its text and links have to decide, 0 if not."""
    found = 0
    for a, b, c in NAMES.findall(attributes):
        for name in (a or b or c).split():
            words = re.split("[-_]+", name)
            if any(map(ASIDE.fullmatch, words)):
                return 2
            if any(map(MAYBE_ASIDE.fullmatch, words)):
                found = max(found, 2 if all(MAYBE_ASIDE.fullmatch(w) or LAYOUT.fullmatch(w) for w in words) else 1)
    return found


def _drop_asides(nodes: list[Node]) -> None:
    """Drop the doubtful elements, except those that wrap the page's main part.

    That part is the article or main element inside the fewest doubtful
    elements, so articles within a comment section don't count beside the
    page's own. Without one, it is whatever holds most of the paragraph text.
    An element that may be named like an aside is one if half its text is links.
    """
    depth, prose, length, linked = [0] * len(nodes), [n.prose for n in nodes], [n.length for n in nodes], [n.linked for n in nodes]
    for node in reversed(nodes[1:]):
        for total in (prose, length, linked):
            total[node.parent.order] += total[node.order]
        node.doubtful = node.doubtful or node.named == 1 and 2 * linked[node.order] >= length[node.order]
    for node in nodes[1:]:
        depth[node.order] = depth[node.parent.order] + node.doubtful
    own = [n for n in nodes if n.tag in PREFERRED and not n.named and not n.dropped and length[n.order]]
    least = min((depth[n.order] for n in own), default=0)
    wraps = [not own and prose[n.order] > WRAPPER_SHARE * prose[0] for n in nodes]
    for node in own:
        if depth[node.order] == least:
            while node and not wraps[node.order]:
                wraps[node.order], node = True, node.parent
    for node in nodes[1:]:
        node.dropped = node.dropped or node.parent.dropped or node.doubtful and not wraps[node.order]


class Inline:
    """The open inline elements, each with the depth of the block that it is in."""

    def __init__(self):
        self.open_, self.count, self.links, self.asides = [], Counter(), 0, 0

    def start(self, tag: str, depth: int, aside: bool) -> None:
        self.open_.append((tag, depth, aside))
        self.count[tag, depth] += 1
        self.links += tag == "a"
        self.asides += aside

    def _pop(self) -> str:
        tag, depth, aside = self.open_.pop()
        self.count[tag, depth] -= 1
        self.links -= tag == "a"
        self.asides -= aside
        return tag

    def end(self, tag: str, depth: int) -> None:
        """Close the last element of this kind in the present block, and those opened after it."""
        if self.count[tag, depth]:
            while self._pop() != tag:
                pass

    def leave(self, depth: int) -> None:
        """Close the elements in blocks of at least this depth."""
        while self.open_ and self.open_[-1][1] >= depth:
            self._pop()


def blocks_of(html: str) -> tuple[list[tuple[Node, str]], list[Node]]:
    """Blocks of text with the element that holds each, and all block elements, in page order."""
    root = Node("", None, False, 0)
    nodes, blocks, open_, inline, kinds_open = [root], [], [root], Inline(), Counter()
    at, parts, linked, plain = 0, [], 0, False

    def finish():
        """End a block of text; one that only has inline elements named like asides is dropped."""
        nonlocal parts, linked, plain
        text, holder = " ".join("".join(parts).split()), open_[-1]
        if text and plain and not holder.dropped:
            blocks.append((holder, text))
            holder.length += len(text)
            holder.linked += min(linked, len(text))
            if holder.tag == "p" or len(text) >= PARAGRAPH:
                holder.prose += len(text) - min(linked, len(text))
        parts, linked, plain = [], 0, False

    def close(k):
        finish()
        inline.leave(k)
        for node in open_[k:]:
            kinds_open[node.tag] -= 1
        del open_[k:]

    while True:
        found = TAG.search(html, at)
        if not open_[-1].dropped:
            text = unescape(html[at : found.start() if found else len(html)])
            parts.append(text)
            linked += len(text) if inline.links else 0
            plain = plain or not inline.asides and bool(text) and not text.isspace()
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if tag in INLINE:
                inline.end(tag, len(open_) - 1)
            elif kinds_open[tag]:
                close(next(k for k in range(len(open_) - 1, 0, -1) if open_[k].tag == tag))
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br" or tag not in INLINE:
            parts.append(" ")
        if tag in INLINE:
            if tag not in EMPTY:
                inline.start(tag, len(open_) - 1, aside_name(found[3]) == 2)
            continue
        kinds, walls = CLOSES.get(tag, ("", ""))
        for k in range(len(open_) - 1, 0, -1):
            if open_[k].tag in kinds.split() or open_[k].tag == "p":
                close(k)
                break
            if open_[k].tag in walls.split() or not kinds:
                break
        finish()
        if tag in EMPTY:
            continue
        node = Node(tag, open_[-1], open_[-1].dropped or tag in DROPPED, len(nodes), aside_name(found[3]))
        kinds_open[tag] += 1
        open_.append(node)
        nodes.append(node)
    finish()
    _drop_asides(nodes)
    for node in nodes:
        if node.dropped:
            node.length = node.linked = 0
    return [(holder, text) for holder, text in blocks if not holder.dropped], nodes


def _good_siblings(best: Node, nodes: list[Node], texts: dict[int, str]) -> set[int]:
    """Siblings of the best container that belong to the main text.

    Containers are judged by their points. Paragraphs and headings have passed
    theirs to the parent, so their own length and links decide. Lower headings
    stay if what follows them does.
    """
    kept, follows = set(), False
    for node in reversed(nodes):
        if not node.tag or node.parent is not best.parent or node.tag in ("html", "body") or node.dropped:
            continue
        if node is best:
            follows = True
            continue
        few_links = node.length > 0 and node.linked < LINKED_SHARE * node.length
        if node.tag in HEADINGS:
            good = few_links and (follows or node.tag == "h1")
        elif node.tag == "p":
            good = few_links and (node.length >= PARAGRAPH or not node.linked and bool(SENTENCE_END.search(texts.get(node.order, ""))))
        else:
            good = node.points > 0 and node.points >= SIBLING_SHARE * best.points
        follows = good
        if good:
            kept.add(node.order)
    return kept


def main_text(html: str | None) -> str:
    """Blocks of the page's main text, joined by blank lines; empty if there is none."""
    blocks, nodes = blocks_of(html or "")
    for holder, text in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        points *= 1 - holder.linked / max(1, holder.length)
        above, depth = (holder.parent or holder) if holder.tag not in ("div", "section", *PREFERRED) else holder, 1
        while above and depth < 6:
            above.points += points / depth
            above, depth = above.parent, depth + 1 if depth > 1 else 2
    for node in reversed(nodes[1:]):
        if above := node.parent:
            above.length += node.length
            above.linked += node.linked
    for node in nodes:
        node.points = node.points * (1 - node.linked / node.length) if node.length and not node.dropped else 0.0
    best = max(nodes, key=lambda n: n.points, default=None)
    if not best or not best.points:
        return ""
    above = best
    while above := above.parent:  # a page's own article element holds its title and lead too
        if above.tag in PREFERRED:
            best = above
    kept = {best.order}
    if best.tag:
        kept |= _good_siblings(best, nodes, {holder.order: text for holder, text in blocks})
    inside = [False] * len(nodes)
    for node in nodes:
        above = node.parent
        inside[node.order] = node.order in kept or bool(above and inside[above.order])
    return "\n\n".join(text for holder, text in blocks if inside[holder.order])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages(page_id, url, html)``.

    Null and empty pages, and pages without main text, get an empty text.
    Repeated rows each get a row; other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                  ["page_id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
