"""Text blocks of an HTML page and the containers that hold them."""

from __future__ import annotations

import re
from html import unescape

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that group blocks.  Blocks inside an article belong to the article as a whole.
CONTAINERS = frozenset("body div article main section td center".split())
#: Elements that never hold main text.
FURNITURE = frozenset("head template nav menu footer aside form button select object svg canvas dialog".split())
#: An end tag that isn't one of these cannot close them either.
CLOSING = CONTAINERS | FURNITURE | {"html", "header"}
#: Elements that end where the next one of their kind begins.
UNCLOSED = frozenset("p li dt dd tr td th option".split())
#: Words in a class, id or role that mark page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies copyright dialog disqus footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo promoted promotion recommended related replies search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: A class like ``no-sidebar`` speaks of something that lies elsewhere.
ABOUT_OTHERS = frozenset("has is no with without".split())
#: A container is named by its last steps, so that deep nesting cannot make long names.
STEPS_IN_PATH = 8

#: Comments and declarations; elements whose content is no markup, whole; then single tags.  What the end of the
#: page cuts off counts as closed there, so that no pattern is tried again from every later position.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<[!?][^>]*+(?:>|\Z)
    |<(?:(script|style|title|textarea|iframe|noscript)\b)[^>]*+>.*?(?:</\1\s*+>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""",
                     re.DOTALL | re.IGNORECASE | re.VERBOSE)
_MARK = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\d+")


def _is_furniture(tag: str, marks: list[str], in_article: bool) -> bool:
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main"):
        return False
    for mark in marks:
        words = [word.lower() for word in _WORD.findall(mark)]
        if words and words[0] not in ABOUT_OTHERS and not FURNITURE_WORDS.isdisjoint(words):
            return True
    return False


def _marks(attributes: str) -> list[str]:
    """Classes, id and role of a start tag, in this order."""
    found = {name.lower(): quoted or single or bare for name, quoted, single, bare in _MARK.findall(attributes)}
    return [*found.get("class", "").split(), *filter(None, map(found.get, ("id", "role")))]


class PageBlocks:
    """Splits a page into blocks of text, each with the container that holds it.

    ``paths[c]`` is the generalised path of container ``c``: tags with their
    first class or id, numbers replaced by ``0``.  ``parents[c]`` is the
    container around it.  ``blocks`` lists ``(container, text, characters in
    links, is a heading)`` in page order.
    """

    def __init__(self, html: str):
        self.paths, self.parents, self.blocks = [""], [-1], []
        self._in_article = [False]
        #: Open elements that matter: tag, and the container and furniture state around it.
        self._open: list[tuple[str, int, bool]] = []
        self._container, self._dropped = 0, False
        text: list[str] = []
        linked, in_link, heading, done = 0, False, False, 0
        for markup in _MARKUP.finditer(html):
            start = markup.start()
            if start > done and not self._dropped:
                text.append(html[done:start])
                linked += start - done if in_link else 0
            done = markup.end()
            tag = markup["tag"]
            if tag is None:
                continue
            tag = tag.lower()
            if tag == "br":
                text.append(" ")
            elif tag == "a":
                in_link = not markup["end"]
            elif tag not in INLINE:
                if text:
                    self._add_block(text, linked, heading)
                    text = []
                linked, in_link, heading = 0, False, tag in HEADINGS and not markup["end"]
            if markup["end"]:
                self._close(tag)
            elif tag not in VOID:
                self._start(tag, markup["attributes"])
        if not self._dropped:
            text.append(html[done:])
        self._add_block(text, linked, heading)

    def _add_block(self, text: list[str], linked: int, heading: bool) -> None:
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            self.blocks.append((self._container, joined, linked, heading))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in UNCLOSED and self._open and self._open[-1][0] == tag:
            self._close(tag)
        in_article = self._in_article[self._container]
        marks = _marks(attributes) if attributes else []
        dropped = self._dropped or _is_furniture(tag, marks, in_article)
        if dropped or tag in CLOSING:
            self._open.append((tag, self._container, self._dropped))
            self._dropped = dropped
        if tag in CONTAINERS and not dropped and not in_article:
            step = f"{tag}.{_NUMBER.sub('0', marks[0])}" if marks else tag
            around = self.paths[self._container]
            self.paths.append(">".join([*around.split(">"), step][-STEPS_IN_PATH:]) if around else step)
            self.parents.append(self._container)
            self._in_article.append(tag == "article")
            self._container = len(self.paths) - 1

    def _close(self, tag: str) -> None:
        """Leave the innermost open ``tag``; text-level elements don't end what lies around their container."""
        for depth in range(len(self._open) - 1, -1, -1):
            opened, container, dropped = self._open[depth]
            if opened == tag:
                self._container, self._dropped = container, dropped
                del self._open[depth:]
                return
            if opened in CLOSING and tag not in CLOSING:
                return
