"""Parse possibly malformed HTML into a well-formed tree of block elements and text nodes."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from starforge.session import pickle_module_by_value

pickle_module_by_value(__name__)

TEXT_LABEL = "#text"
# Label suffix for elements whose markup identifies them as boilerplate.
BOILERPLATE_MARKER = "!"

_MAX_DEPTH = 48

# Elements without readable text. Only raw tags extend to the end of the page when left unclosed.
_RAW_TAGS = {"script", "style"}
_IGNORED_TAGS = _RAW_TAGS | set(
    "button iframe noscript select svg template textarea title".split()
)
# Void elements that end a text block.
_BREAK_TAGS = {"br", "hr"}
# Block-level elements. All others are treated as inline formatting.
_BLOCK_TAGS = set("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul
    """.split())
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
# Keywords in a class, id or role that indicate ads and other boilerplate.
_ADVERT_WORDS = set(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set("""
    banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup related replies share sidebar social subscribe widget
    """.split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>? | </?\Z
      | <(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Numeric character references too long for int(). Like any out-of-range value, they map to U+FFFD.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{1000,};?")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe a state or topic, such as "has-sidebar", rather than the element's role.
_MODIFIER_PREFIX_PATTERN = re.compile("(?:has|with|no|tag|category)[-_]")


class Node(NamedTuple):
    """An element with ``children``, or a ``text`` block with ``link_chars`` characters in links."""

    label: str
    children: list
    text: str = ""
    link_chars: int = 0


def parse_page(source: str) -> Node:
    """Parse a page into a block tree, inferring missing end tags and ignoring unmatched ones."""
    root = Node("html", [])
    stack, open_counts = [("html", root)], Counter()
    text_buffer, link_chars, in_link = [], 0, False

    def pop_element() -> str:
        tag, _ = stack.pop()
        open_counts[tag] -= 1
        return tag

    for text, tag, attributes, is_end_tag in _tokenize_html(
        _OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", source)
    ):
        if text:
            text_buffer.append(html.unescape(text))
            link_chars += in_link * len(text_buffer[-1])
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        if tag not in _BLOCK_TAGS and tag not in _BREAK_TAGS:
            continue
        if block := " ".join("".join(text_buffer).split()):
            stack[-1][1].children.append(
                Node(TEXT_LABEL, [], block, min(link_chars, len(block)))
            )
        text_buffer, link_chars = [], 0
        if is_end_tag:
            in_link = False
            while open_counts[tag] and pop_element() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            while stack[-1][0] == "p" or stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                pop_element()
            # An article's header is boilerplate, but the title inside it is main content.
            is_title = tag == "h1" and [name for name, _ in stack[-2:]] == [
                "article",
                "header",
            ]
            node = stack[-2 if is_title else -1][1]
            if len(stack) < _MAX_DEPTH:
                node.children.append(node := Node(_build_label(tag, attributes), []))
            stack.append((tag, node))
            open_counts[tag] += 1
    return root


def get_tag(label: str) -> str:
    """Return the tag name from a node label."""
    return label.partition(".")[0].removesuffix(BOILERPLATE_MARKER)


def _tokenize_html(source: str) -> Iterator[tuple[str, str, str, bool]]:
    """Yield ``(preceding_text, tag, attributes, is_end_tag)`` for each tag."""
    position, unclosed_tags = 0, set()
    while match := _MARKUP_PATTERN.search(source, position):
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield source[position : match.start()], tag, attributes, bool(slash)
        position = match.end()
        if slash or tag in unclosed_tags or not _is_ignored(tag, attributes):
            continue
        if end_match := re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(
            source, position
        ):
            position = end_match.end()
            yield "", tag, "", True
        elif tag in _RAW_TAGS:
            position = len(source)
        else:
            unclosed_tags.add(tag)
    yield source[position:], "br", "", False


def _is_ignored(tag: str, attributes: str) -> bool:
    if tag in _IGNORED_TAGS:
        return tag in _RAW_TAGS or not attributes.endswith("/")
    if tag in _BLOCK_TAGS or tag in ("html", "body") or not attributes:
        return False
    _, words, is_hidden = _parse_attribute_hints(attributes)
    return is_hidden or not _ADVERT_WORDS.isdisjoint(words)


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and its first class, role or id, dropping page-specific digits."""
    name, words, is_hidden = (
        _parse_attribute_hints(attributes) if attributes else ("", (), False)
    )
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
    return (
        ".".join([tag, *_NAME_WORD_PATTERN.findall(name)[:4]])
        + BOILERPLATE_MARKER * is_boilerplate
    )


def _parse_attribute_hints(attributes: str) -> tuple[str, list[str], bool]:
    """Return an element's first class, role or id, the words in all of them, and a hidden flag."""
    values = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "role", "id")).split()
    semantic_names = " ".join(
        name for name in names if not _MODIFIER_PREFIX_PATTERN.match(name)
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return (
        "".join(names[:1]),
        [word.lower() for word in _NAME_WORD_PATTERN.findall(semantic_names)],
        is_hidden,
    )
