"""Score a page's containers as main-content candidates and compute their tag-class paths."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from itertools import chain

from forecourt.llm.html_blocks import Element, parse_html, plain_text, unescape_html

# Tags, ARIA roles and class or id words that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts alert banner breadcrumb"
    " breadcrumbs comment commentlist comments consent cookie cookies copyright discussion disqus"
    " foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination"
    " popup promo rail recommended related replies reply respond responses share sharing side"
    " sidebar sidenav signup social sponsor sponsored subnav subscribe toolbar topbar topnav"
    " widget".split()
)
# The main layout sections. The page wrapper is often named after one of them.
_LAYOUT_TAGS = frozenset("article aside footer header nav".split())
_LAYOUT_WORDS = frozenset("footer menu nav navigation rail side sidebar".split())
# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate an element's role.
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
_HEADINGS = _SUBHEADINGS | {"h1"}
_TEXT_TAGS = _HEADINGS.union("p pre li dd dt ul ol dl blockquote figcaption".split())

_WORD_CHARACTER = re.compile(r"\w")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])[0-9]+|[0-9]{3,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# A container outscores its parent if it holds more than this fraction of the parent's prose.
_SCORE_DECAY = 0.85
_ARTICLE_BONUS = 1.5
_HEADLINE_BONUS = 1.5
# At least this many links with no words between them count as a menu, except inside an article.
_MENU_LINKS = 3


def _extract_role_words(element: Element) -> set[str]:
    """Return the words in the classes and id. Slug ids on headings repeat the text, so are skipped."""
    names = element.attributes.get("class", "").split()
    element_id = element.attributes.get("id", "")
    if element.tag not in _HEADINGS or element_id.isalpha():
        names.append(element_id)
    tokenized = ([word.lower() for word in _NAME_WORD.findall(name)] for name in names)
    return {
        word
        for words in tokenized
        if _MODIFIER_WORDS.isdisjoint(words)
        for word in words
    }


def _path_segment(element: Element) -> str:
    """Build a path segment from the tag and sorted classes (or else id), masking serial numbers."""
    names = element.attributes.get("class") or element.attributes.get("id", "")
    return ".".join([element.tag, *sorted(set(_SERIAL_NUMBER.sub("#", names).split()))])


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return bool(_HIDDEN_STYLE.search(attributes.get("style", "")))


def _find_article_containers(
    best: Element, candidates: Sequence[Element]
) -> set[Element]:
    """Find the same-class containers an article spans. Bare cells and divs are layout, so not merged."""
    classes = best.attributes.get("class")
    if best.tag in ("div", "td") and not (
        classes or best.parent.attributes.get("class")
    ):
        return {best}
    return {
        element for element in candidates if element.attributes.get("class") == classes
    }


class ScoredPage:
    """A page whose containers are scored by their prose: text outside links and boilerplate."""

    def __init__(self, source: str):
        self._page = parse_html(source)
        self._root, *self._elements = self._page.elements
        # In code blocks, a class such as "comment" is only used for syntax highlighting.
        code_elements = self._within(
            {e for e in self._elements if e.tag in ("pre", "code")}
        )
        role_candidates = (
            e for e in self._elements if e.attributes and e not in code_elements
        )
        self._words = {
            element: _extract_role_words(element) for element in role_candidates
        }
        self._links = {
            e for e in self._elements if e.tag == "a" and "href" in e.attributes
        }
        self._linked = self._within(self._links)
        self._headlines = {element for element in self._elements if element.tag == "h1"}
        self._lengths = Counter()
        for element, raw in chain.from_iterable(self._page.blocks):
            self._lengths[element] += len(raw.strip())
        self._furniture = self._find_furniture(frames=set())
        self._scores = self._score()
        if not self._scores:
            self._furniture = self._find_furniture(self._frames())
            self._scores = self._score()

    def _around(self, elements: set[Element]) -> set[Element]:
        """Return the given elements and all their ancestors."""
        ancestors = set(elements)
        for element in reversed(self._elements):
            if element in ancestors:
                ancestors.add(element.parent)
        return ancestors

    def _within(self, elements: set[Element]) -> set[Element]:
        """Return the given elements and all their descendants."""
        descendants = set(elements)
        for element in self._elements:
            if element.parent in descendants:
                descendants.add(element)
        return descendants

    def _is_article(self, element: Element) -> bool:
        has_article_word = not _ARTICLE_WORDS.isdisjoint(self._words.get(element, ()))
        return has_article_word or element.tag == "article"

    def _bulky(self) -> set[Element]:
        """Return the elements that contain more than half of the page's text."""
        lengths = self._lengths.copy()
        for element in reversed(self._elements):
            lengths[element.parent] += lengths[element]
        return {
            element
            for element, length in lengths.items()
            if 2 * length > lengths[self._root]
        }

    def _frames(self) -> set[Element]:
        """Find wrappers for a page with no headline: elements with most text and a layout section."""

        def get_boilerplate_words(element: Element) -> frozenset[str]:
            return _BOILERPLATE_WORDS.intersection(self._words.get(element, ()))

        sections = [
            e
            for e in self._elements
            if e.tag in _LAYOUT_TAGS or get_boilerplate_words(e) & _LAYOUT_WORDS
        ]
        candidates = (
            self._around({section.parent for section in sections}) & self._bulky()
        )
        return {
            element
            for element in candidates
            if get_boilerplate_words(element) <= _LAYOUT_WORDS
        }

    def _menus(self) -> set[Element]:
        """Return the elements that contain several links and no words outside them."""
        non_link_runs = (
            run
            for run in chain.from_iterable(self._page.blocks)
            if run[0] not in self._linked
        )
        with_words = self._around(
            {
                e
                for e, raw in non_link_runs
                if _WORD_CHARACTER.search(unescape_html(raw))
            }
        )
        link_counts = Counter(self._links)
        for element in reversed(self._elements):
            link_counts[element.parent] += link_counts[element]
        return {
            element for element, count in link_counts.items() if count >= _MENU_LINKS
        } - with_words

    def _find_furniture(self, frames: set[Element]) -> set[Element]:
        main_elements = {
            e for e in self._elements if "main" in (e.tag, e.attributes.get("role"))
        }
        articles = set(filter(self._is_article, self._elements))
        content = self._within(main_elements | articles)
        with_headline = self._around(self._headlines)
        with_heading = self._around({e for e in self._elements if e.tag in _HEADINGS})
        menus = self._menus() - content - with_headline
        # A layout wrapper may be a form, or be named after a sidebar that it contains.
        wrappers = frames | self._around(
            main_elements | (with_headline & (articles | self._bulky()))
        )

        def is_boilerplate(element: Element) -> bool:
            role = element.attributes.get("role")
            words = self._words.get(element, ())
            if element.tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
                return True
            if element in menus or _is_hidden(element):
                return True
            if element.tag == "header" or (
                "header" in words and element.tag not in _SUBHEADINGS
            ):
                return not (element.parent in content and element in with_heading)
            likely_boilerplate = (
                element.tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(words)
            )
            return likely_boilerplate and element not in wrappers

        return self._within(set(filter(is_boilerplate, self._elements)))

    def _score(self) -> dict[Element, float]:
        ignored = self._furniture | self._linked
        prose_scores = Counter(
            {e: length for e, length in self._lengths.items() if e not in ignored}
        )
        with_headline = self._around(self._headlines - self._furniture)
        scores = {}
        for element in [*reversed(self._elements), self._root]:
            score = prose_scores[element]
            if score and element.container is element and element.tag not in _TEXT_TAGS:
                bonus = _ARTICLE_BONUS if self._is_article(element) else 1
                bonus *= _HEADLINE_BONUS if element in with_headline else 1
                scores[element] = score * bonus
                score *= _SCORE_DECAY
            prose_scores[element.parent] += score
        return scores

    def _best(self, containers: Sequence[Element] | None = None) -> Element | None:
        return max(containers or self._scores, key=self._scores.get, default=None)

    def best_path(self) -> str | None:
        """Return the path from the root to the top-scoring container, or None if there is no prose."""
        segments, element = [], self._best()
        while element:
            segments.append(_path_segment(element))
            element = element.parent and element.parent.container
        return " ".join(reversed(segments)) or None

    def _at(self, path: str) -> list[Element]:
        """Return the containers that match `path` and contain prose."""
        segments = path.split(" ")
        depths = {self._root: 1}
        for element in self._elements:
            depth = depths.get(element.parent.container, len(segments))
            if (
                element.container is element
                and [_path_segment(element)] == segments[depth : depth + 1]
            ):
                depths[element] = depth + 1
        return [
            e
            for e, depth in depths.items()
            if depth == len(segments) and e in self._scores
        ]

    def extract(self, paths: Sequence[str]) -> tuple[str, str | None]:
        """Return (text, path) for the first of `paths` that matches a container with prose.

        If none matches, use the page's own best path and return None as the path. A container
        inside an `article` element expands to that whole element, to keep its title and lead.
        """
        if not self._scores:
            return "", None
        path, containers = next(
            ((p, matches) for p in paths if (matches := self._at(p))), (None, [])
        )
        best = self._best(containers)
        article_containers = _find_article_containers(
            best, containers or self._at(self.best_path())
        )
        articles = {
            element
            for element in self._around(article_containers)
            if element.tag == "article"
        }
        content = self._within(article_containers | articles) - self._furniture
        blocks = (
            "".join(raw for e, raw in block if e in content)
            for block in self._page.blocks
        )
        return "\n\n".join(filter(None, map(plain_text, filter(None, blocks)))), path
