"""Parse an HTML page, remove boilerplate, score its containers and extract their text."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_CONTAINER_TAGS = {"article", "body", "div", "main", "section", "td"}
_BLOCK_TAGS = (_BOILERPLATE_TAGS | _CONTAINER_TAGS) | set(
    "address blockquote br caption center dd details dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hr li ol p pre summary table th tr ul".split()
)
# The open elements that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookiebar cookies dialog "
    "discussion disqus footer gdpr header masthead menu menubar modal nav navbar navigation "
    "newsletter notice pagination popup promo related relatedposts replies reply respond share "
    "sharedaddy sharing sidebar sidenav signup social sponsor sponsored submenu subnav subscribe "
    "toolbar topbar topnav widget".split()
)
# Boilerplate markers that can also appear on an article's wrapper, such as `sidebar-left`.
_LAYOUT_MARKERS = {"form", "header", "menu", "nav", "sidebar"}
# Tags and full class names that identify an article or the main content area.
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
_CONTENT_NAMES = _ARTICLE_NAMES | {"content", "main"}
# Classes such as `has-sidebar` or `comments-open` describe an element's state, not its role.
_STATE_CLASS = re.compile(
    r"(has|no|with|is|tag|category)[-_]|.*[-_](open|closed|enabled|free)$"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAX_PATH_CHARS = 256
_LINK_WEIGHT = -0.5
_PARENT_SHARE = 0.7
_ARTICLE_BONUS = 2.0
_TITLE_BONUS = 1.5


class _Element:
    def __init__(self, tag: str, attributes: dict, parent: "_Element | None"):
        self.tag, self.parent = tag, parent
        self.chars = self.prose = 0
        self.titled = tag in ("h1", "main")
        self.linked = "href" in attributes or bool(parent and parent.linked)
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.dropped = tag in _NON_TEXT_TAGS
        markers = {tag} & _BOILERPLATE_TAGS
        names = set()
        path_segment = tag
        if attributes:
            raw_names = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            semantic_names = (
                name for name in raw_names.split() if not _STATE_CLASS.match(name)
            )
            names = {
                "-".join(_NAME_WORD.findall(name)).lower() for name in semantic_names
            } - {""}
            markers |= _BOILERPLATE_WORDS.intersection("-".join(names).split("-"))
            path_segment = ".".join([tag, *sorted(names)])
            invisible = _INVISIBLE_STYLE.search(attributes.get("style") or "")
            self.dropped |= "hidden" in attributes or bool(invisible)
        roles = {tag, *names} if tag in _CONTAINER_TAGS and not markers else set()
        self.in_article = bool(roles & _ARTICLE_NAMES or (parent and parent.in_article))
        self.contents = len(roles & _CONTENT_NAMES)
        keep_header = self.in_article or (parent and parent.tag == "main")
        self.marks = markers - {"header"} if keep_header else markers
        self.path = parent.path if parent else path_segment
        if parent and tag in _CONTAINER_TAGS:
            self.path = f"{parent.path}>{path_segment}"[-_MAX_PATH_CHARS:]

    def wraps(self, body: "_Element") -> bool:
        """Check if apparent boilerplate is a form, layout or unclosed tag wrapping the content."""
        if 2 * self.chars <= body.chars:
            return False
        if self.titled and (self.tag == "form" or self.tag in _CONTAINER_TAGS):
            return True
        return self.marks <= _LAYOUT_MARKERS and 0 < self.contents == body.contents

    def score(self) -> float:
        bonus = _ARTICLE_BONUS if self.tag in ("article", "main") else 1
        return self.prose * bonus * (_TITLE_BONUS if self.titled else 1)


class Page(HTMLParser):
    """A parsed HTML page. Tolerates unclosed and unmatched tags and arbitrarily deep nesting.

    A container's path lists the tags and classes of its ancestor containers and itself. Digits are
    stripped so that all pages built from the same template have the same paths.
    """

    def __init__(self, html: str):
        super().__init__()
        self._current = _Element("body", {}, None)
        self._elements = [self._current]
        self._open: Counter[str] = Counter()
        self._runs: list[tuple[int, _Element, str]] = []
        self._block = 0
        self.feed(html)
        self.close()
        self._weigh()

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        return self.parse_bogus_comment(start)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self._block += 1
        if tag in _VOID_TAGS:
            return
        while tag in _BLOCK_TAGS and self._current.block.tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._leave(self._current.block.tag)
        self._current = _Element(tag, dict(attrs), self._current)
        self._elements.append(self._current)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._block += 1
        if self._open[tag]:
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        element = self._current
        char_count = len(data.strip())
        element.chars += char_count
        element.prose += char_count * (_LINK_WEIGHT if element.linked else 1)
        self._runs.append((self._block, element, data))

    def _leave(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1

    def _weigh(self) -> None:
        body, *descendants = self._elements
        for element in reversed(descendants):
            if not element.dropped:
                element.parent.chars += element.chars
                element.parent.titled |= element.titled
                element.parent.contents += element.contents
        for element in reversed(descendants):
            element.dropped |= bool(element.marks) and not element.wraps(body)
            if not element.dropped:
                full_weight = element.parent.in_article or element.tag == "section"
                weight = (
                    _PARENT_SHARE
                    if element.tag in _CONTAINER_TAGS and not full_weight
                    else 1
                )
                element.parent.prose += element.prose * weight
        for element in descendants:
            element.dropped |= element.parent.dropped

    def _containers(self) -> list[_Element]:
        return [
            e
            for e in self._elements
            if e.tag in _CONTAINER_TAGS and e.prose and not e.dropped
        ]

    def best_path(self) -> str | None:
        """Return the top-scoring container's path (innermost on a tie), or None without prose."""
        best = max(reversed(self._containers()), key=_Element.score, default=None)
        return best.path if best and best.prose > 0 else None

    def choose_path(self, preferred_paths: Iterable[str]) -> str | None:
        """Return the first preferred path with text on this page, falling back to `best_path`."""
        page_paths = {container.path for container in self._containers()}
        return (
            next((path for path in preferred_paths if path in page_paths), None)
            or self.best_path()
        )

    def text(self, path: str | None) -> str:
        """Return the text of the containers at `path`, one block per line, without boilerplate.

        Containers that are mostly links are skipped if another container at that path has prose.
        """
        matches = [
            container for container in self._containers() if container.path == path
        ]
        selected = {container for container in matches if container.prose > 0} or set(
            matches
        )
        for element in self._elements:
            if element.parent in selected and not element.dropped:
                selected.add(element)
        blocks: dict[int, list[str]] = {}
        for block_id, element, data in self._runs:
            if element in selected:
                blocks.setdefault(block_id, []).append(data)
        lines = (" ".join("".join(fragments).split()) for fragments in blocks.values())
        return "\n".join(filter(None, lines))
