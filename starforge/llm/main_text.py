"""Extract a page's main text, using its host's wrapper to find the slots that hold the article."""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from starforge.llm.html_pages import BOILERPLATE_MARKER, TEXT_LABEL, Node, get_tag
from starforge.llm.wrappers import Term
from starforge.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Text is treated as part of the template after this many identical occurrences.
MIN_REPEATS = 5

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that are part of the body text, never its container.
_PROSE_TAGS = _HEADINGS | {
    TEXT_LABEL,
    "blockquote",
    "dl",
    "figure",
    "ol",
    "p",
    "pre",
    "ul",
}
# Elements treated as navigation menus if they contain mostly link text.
_LINK_CONTAINER_TAGS = {"center", "div", "dl", "ol", "section", "table", "td", "ul"}
# Minimum text share among siblings for a container to be the article, without and with the title.
_MAIN_SHARE, _TITLED_SHARE = 0.7, 0.3

_Match = tuple[Node, Term]


class _Profile(NamedTuple):
    """Slot, fixed and link character counts under a term on all pages, excluding boilerplate."""

    slots: int
    fixed: int
    links: int
    has_title: bool
    is_furniture: bool


class Extractor:
    """Extracts the main text from a host's pages using that host's wrapper.

    Fixed text, elements marked up as boilerplate and containers with high link density across the
    host are treated as template. The article is the page's ``article`` or ``main`` element, falling
    back to the innermost element with most of the slot text across the host. Host-wide statistics
    keep this correct on a page whose article is shorter than the surrounding content.
    """

    def __init__(self, wrapper: Term):
        self._wrapper = wrapper
        self._all_chars = _count_slot_chars(wrapper)
        self._profiles: dict[Term, _Profile] = {}
        self._profile(wrapper)
        self._learned = dict(self._profiles)

    def extract(self, page: Node) -> str:
        """Return the article's text blocks in document order, one per line."""
        node, term = self._article((page, self._wrapper))
        profile = self._profile(term)
        # If the article is mostly fixed text, the host's pages are duplicates, so keep that text.
        text = "\n".join(
            self._blocks(node, term, keep_fixed=profile.fixed > profile.slots)
        )
        if len(self._profiles) > len(self._learned):
            self._profiles = dict(self._learned)
        return text

    def _profile(self, term: Term) -> _Profile:
        if term not in self._profiles:
            build_profile = (
                _text_profile if term.label == TEXT_LABEL else self._element_profile
            )
            self._profiles[term] = build_profile(term)
        return self._profiles[term]

    def _element_profile(self, term: Term) -> _Profile:
        child_profiles = [
            p for p in map(self._profile, term.children()) if not p.is_furniture
        ]
        slots, fixed, links = (
            sum(child[field] for child in child_profiles) for field in range(3)
        )
        tag = get_tag(term.label)
        has_title = tag in ("h1", "main") or any(
            child.has_title for child in child_profiles
        )
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        wraps_page = has_title and 2 * slots > self._all_chars and tag != "header"
        is_marked_boilerplate = (
            term.label.endswith(BOILERPLATE_MARKER) and not wraps_page
        )
        is_menu = tag in _LINK_CONTAINER_TAGS and links > slots + fixed
        return _Profile(
            slots, fixed, links, has_title, is_marked_boilerplate or is_menu
        )

    def _content(self, node: Node, term: Term) -> list[_Match]:
        """Pair non-boilerplate children with terms, deriving a term for any not in the wrapper."""
        matches = zip(node.children, term.match_children(node))
        resolved = [
            (child, child_term or Term.of(child)) for child, child_term in matches
        ]
        return [match for match in resolved if not self._profile(match[1]).is_furniture]

    def _weight(self, match: _Match) -> float:
        """Return the term's average number of slot characters per occurrence."""
        return self._profile(match[1]).slots / match[1].seen

    def _declared(self, match: _Match, tag: str) -> Iterator[_Match]:
        for child in self._content(*match):
            if get_tag(child[0].label) == tag:
                yield child
            elif get_tag(child[0].label) not in _PROSE_TAGS:
                yield from self._declared(child, tag)

    def _article(self, region: _Match) -> _Match:
        region = max(self._declared(region, "main"), key=self._weight, default=region)
        articles = list(self._declared(region, "article"))
        if articles:
            best = max(
                articles,
                key=lambda match: (self._weight(match), _count_page_chars(match[0])),
            )
            if self._profile(best[1]).has_title or 4 * self._weight(
                best
            ) >= self._weight(region):
                return best
        while inner := self._dominant(self._content(*region)):
            region = inner
        return region

    def _dominant(self, children: list[_Match]) -> _Match | None:
        """Return the container with the title and enough text, or else with most of the text."""
        non_empty = [child for child in children if self._weight(child)]
        containers = [
            child for child in non_empty if get_tag(child[0].label) not in _PROSE_TAGS
        ]
        total = sum(map(self._weight, non_empty))
        term_counts = Counter(term for _, term in non_empty)
        for node, term in containers:
            # One of several sections is only part of the article, even if it contains the title.
            is_standalone = term_counts[term] == 1 and get_tag(node.label) != "section"
            has_enough_text = self._weight((node, term)) >= _TITLED_SHARE * total
            if (
                is_standalone
                and has_enough_text
                and self._profile(term).has_title
                and _has_multiple_blocks(node)
            ):
                return node, term
        if any(get_tag(node.label) in ("h1", "p") for node, _ in non_empty):
            return None
        return next(
            (
                match
                for match in containers
                if self._weight(match) >= _MAIN_SHARE * total
            ),
            None,
        )

    def _blocks(self, node: Node, term: Term, keep_fixed: bool) -> Iterator[str]:
        if node.label != TEXT_LABEL:
            for match in self._content(node, term):
                yield from self._blocks(*match, keep_fixed)
        elif keep_fixed or not _is_template_text(term):
            yield node.text


def _has_multiple_blocks(node: Node) -> bool:
    """Return whether an element contains more than one block."""
    return len(node.children) > 1 or any(map(_has_multiple_blocks, node.children))


def _is_template_text(text: Term) -> bool:
    return not text.is_slot and text.seen >= MIN_REPEATS


def _text_profile(text: Term) -> _Profile:
    non_link_chars = text.chars - text.link_chars
    fixed_chars = non_link_chars * _is_template_text(text)
    return _Profile(
        non_link_chars - fixed_chars, fixed_chars, text.link_chars, False, False
    )


def _count_slot_chars(term: Term) -> int:
    return _text_profile(term).slots + sum(map(_count_slot_chars, term.children()))


def _count_page_chars(node: Node) -> int:
    return len(node.text) + sum(map(_count_page_chars, node.children))
