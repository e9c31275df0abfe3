"""Parse a web page into scored containers, each with a path and text content.

The parser tolerates malformed HTML and runs in linear time regardless of nesting depth.
"""

import html
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

# Matches comments, raw-text elements, tags and declarations.
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tag categories: possible article containers, block-level elements and void elements.
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset("""
    address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ROOT_TAGS = frozenset(("html", "head", "body"))
# Without a class or id, sharing one of these tags does not imply belonging to the same article.
_LAYOUT_TAGS = frozenset(("center", "div", "td"))

# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sharing sidebar social sponsor sponsored subscribe toolbar
    """.split())
# Names with these prefixes describe an element's content rather than its role, e.g. "has-sidebar".
_MODIFIERS = frozenset("category has no tag with without".split())

_MAX_PATH_DEPTH = 12
# Fraction of a container's score propagated upwards, so a parent only scores higher by combining
# several children.
_SCORE_PROPAGATION_FACTOR = 0.8
_ARTICLE_BONUS = 2.0


def _safe_unescape(text: str) -> str:
    """Apply ``html.unescape`` without raising on character references with thousands of digits."""
    return html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))


@lru_cache(maxsize=4096)
def _parse_start_tag(tag: str, attributes: str) -> tuple[str, str, bool, bool]:
    """Return a start tag's label, generalised path segment, boilerplate flag and header flag."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = attrs.get("class", "").split()
    # Ignore heading ids: they repeat the heading text and do not indicate the element's role.
    ids = [] if re.fullmatch("h[1-6]|a|span", tag) else attrs.get("id", "").split()
    keywords = set()
    for name in (*classes, *ids, *attrs.get("role", "").split()):
        parts = [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
        keywords.update(parts if _MODIFIERS.isdisjoint(parts[:-1]) else ())
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    # Digits and modifier classes vary between pages that use the same template.
    names = {
        name.lower() for name in classes or ids if name.split("-")[0] not in _MODIFIERS
    }
    label = ".".join([tag, *sorted(names)])
    segment = ".".join([tag, *sorted({re.sub("[0-9]+", "*", name) for name in names})])
    return label, segment, is_boilerplate, tag == "header" or "header" in keywords


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    path: tuple[str, ...] = ("body",)
    in_article: bool = False
    label: str = "body"
    is_furniture: bool = False
    holds_article: bool = False
    has_text: bool = False
    weight: float = 0.0

    @property
    def score(self) -> float:
        return self.weight * (_ARTICLE_BONUS if self.tag == "article" else 1)

    @property
    def exact_path(self) -> str:
        """The path with digits kept in its last segment, to distinguish "col-8" from "col-4"."""
        return ">".join((*self.path[:-1], self.label))


def _best(containers: list[_Element]) -> _Element | None:
    return max(containers, key=lambda element: element.score, default=None)


class PageLayout:
    """A parsed page without boilerplate. Containers are scored by text length minus link text."""

    def __init__(self, markup: str):
        self._current = _Element("body")
        self._elements = [self._current]
        self._open = Counter()
        self._block = 0
        self._runs: list[tuple[int, _Element, str]] = []
        parts = _MARKUP_PATTERN.split(markup.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            *(parts[offset::5] for offset in range(2, 6))
        ):
            if tag and (tag := tag.lower()) not in _ROOT_TAGS:
                self._block += tag in _BLOCK_TAGS
                if closing:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._containers = self._scored_containers()

    def _add_text(self, text: str) -> None:
        element, size = self._current, len(text.strip())
        self._runs.append((self._block, element, text))
        element.has_text |= size > 0
        element.weight += -size if self._open["a"] and not self._open["p"] else size

    def _close(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while self._open[tag] > max(target_depth, 0):
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _innermost_block(self) -> _Element | None:
        return (
            self._current if self._current.tag in _BLOCK_TAGS else self._current.block
        )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (block := self._innermost_block()) and block.tag in tags_to_close:
                self._close(block.tag)
        if tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        label, segment, is_boilerplate, is_header = _parse_start_tag(tag, attributes)
        in_article = self._open["article"] > 0
        in_code = self._open["pre"] or self._open["code"]
        path = self._current.path
        self._current = _Element(
            tag,
            self._current,
            self._innermost_block(),
            (*path, segment)[-_MAX_PATH_DEPTH:] if tag in _CONTAINER_TAGS else path,
            in_article,
            label,
            is_furniture=(is_boilerplate and not in_code)
            or (is_header and not in_article),
            holds_article=tag == "main" or (tag == "h1" and in_article),
        )
        self._elements.append(self._current)
        self._open[tag] += 1

    def _scored_containers(self) -> list[_Element]:
        """Score containers and return those with non-boilerplate text, in document order."""
        root, *descendants = self._elements
        for element in reversed(descendants):
            # A container that wraps the whole article is not boilerplate, whatever its name.
            if element.holds_article and element.tag in _CONTAINER_TAGS:
                element.is_furniture = False
            element.parent.holds_article |= (
                element.holds_article and not element.is_furniture
            )
        for element in descendants:
            element.is_furniture |= element.parent.is_furniture
        for element in reversed(descendants):
            if not element.is_furniture:
                should_decay = element.tag in _CONTAINER_TAGS and not element.in_article
                element.parent.weight += element.weight * (
                    _SCORE_PROPAGATION_FACTOR if should_decay else 1
                )
                element.parent.has_text |= element.has_text
        containers = [
            root,
            *(
                e
                for e in descendants
                if e.tag in _CONTAINER_TAGS and not e.is_furniture
            ),
        ]
        return [
            e for e in containers if e.has_text and (e.score > 0 or e.tag == "article")
        ]

    def best_path(self) -> str | None:
        """Return the top-scoring container's path (first on ties), or None if there is no text."""
        best = _best(self._containers)
        return best and ">".join(best.path)

    def best_exact_path(self) -> str | None:
        """Return ``best_path`` with digits kept in its last segment."""
        best = _best(self._containers)
        return best and best.exact_path

    def _article_at(
        self, path: str | None, preferred_paths: Collection[str]
    ) -> set[_Element]:
        candidates = [
            element for element in self._containers if ">".join(element.path) == path
        ]
        best = _best(
            [element for element in candidates if element.exact_path in preferred_paths]
            or candidates
        )
        if best and best.label in _LAYOUT_TAGS:
            return {best}
        return {
            e for e in candidates if e.label == best.label or e.tag not in _LAYOUT_TAGS
        }

    def text_at(self, path: str | None, preferred_paths: Collection[str] = ()) -> str:
        """Extract the article text at ``path``, one block per line.

        Multiple containers at the path are merged if they are sections or share a class or id. For
        layout containers that are unnamed or numbered differently, the top-scoring one is used,
        prioritising those whose exact path is in ``preferred_paths``.
        """
        selected = self._article_at(path, preferred_paths)
        for element in self._elements:
            if element.parent in selected and not element.is_furniture:
                selected.add(element)
        blocks = groupby(
            (run for run in self._runs if run[1] in selected), key=itemgetter(0)
        )
        lines = (
            "".join(_safe_unescape(run[2]) for run in runs).split()
            for _, runs in blocks
        )
        return "\n".join(" ".join(words) for words in lines if words)
