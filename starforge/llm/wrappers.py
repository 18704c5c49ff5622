"""Wrapper induction: build and merge union-free regular expressions over nested tags.

A page starts as an expression that matches only itself. Aligning it with another generalizes it:
differing texts become a slot, elements present on only one side become optional, and where such
elements repeat their neighbors, both collapse into a repeated group. Two wrappers merge in the same
way, so the wrapper for a large host can be built from partial results.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from zlib import crc32

from starforge.llm.html_pages import TEXT_LABEL, Node
from starforge.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Above this many sibling groups, repeats are collapsed even without an alignment mismatch.
_MAX_BODY_GROUPS = 48
_MAX_REPEAT_LENGTH = 4
_SLOT = -1


class Term:
    """An element with a ``body`` of groups, or a text node, with stats on its ``seen`` matches."""

    def __init__(
        self,
        label: str,
        body: list[Group],
        match_count: int,
        chars: int,
        link_chars: int,
        digest: int,
    ):
        self.label = label
        self.body = body
        self.seen = match_count
        self.chars = chars
        self.link_chars = link_chars
        self.digest = digest

    @classmethod
    def of(cls, node: Node) -> Term:
        """Build the expression that matches a subtree of a page."""
        body = _limit_body_width([Group([cls.of(child)]) for child in node.children])
        digest = crc32(node.text.encode(errors="replace"))
        return cls(node.label, body, 1, len(node.text), node.link_chars, digest)

    @property
    def is_slot(self) -> bool:
        """Whether this term's text varies across its matches."""
        return self.digest == _SLOT

    def children(self) -> Iterator[Term]:
        """Iterate over the terms of all groups in the body."""
        return (term for group in self.body for term in group.terms.values())

    def absorb(self, other: Term) -> None:
        """Generalize this term to match everything ``other`` matches. Do not reuse ``other``."""
        self.seen += other.seen
        self.chars += other.chars
        self.link_chars += other.link_chars
        if self.digest != other.digest:
            self.digest = _SLOT
        if self.body or other.body:
            self.body = _merge_bodies(self.body, other.body)

    def match_children(self, node: Node) -> list[Term | None]:
        """Return the matching term in this body for each child of a node, or None if unmatched."""
        outlines = [
            {c.label: {grandchild.label for grandchild in c.children}}
            for c in node.children
        ]
        return [
            None if index is None else self.body[index].terms[child.label]
            for child, index in zip(node.children, _align(self.body, outlines))
        ]

    def __str__(self) -> str:
        if self.label == TEXT_LABEL:
            return "#slot" if self.is_slot else "#fixed"
        return f"{self.label}[{' '.join(map(str, self.body))}]"


class Group:
    """A single term that may be ``optional``, or a ``repeated`` sequence of optional terms."""

    def __init__(
        self, terms: Sequence[Term], optional: bool = False, repeated: bool = False
    ):
        self.terms = {term.label: term for term in terms}
        self.optional, self.repeated = optional, repeated

    def outline(self) -> dict[str, set[str]]:
        """Map each term's label to the labels of its children."""
        return {
            label: {c.label for c in term.children()}
            for label, term in self.terms.items()
        }

    def absorb(self, other: Group) -> None:
        """Add another group's terms to this group, merging those with the same label."""
        self.repeated |= other.repeated
        for label, term in other.terms.items():
            if label in self.terms:
                self.terms[label].absorb(term)
            else:
                self.terms[label] = term

    def __str__(self) -> str:
        terms = " ".join(
            f"{term}{'?' * (len(self.terms) > 1)}" for term in self.terms.values()
        )
        return (
            f"({terms}){'+*'[self.optional]}"
            if self.repeated
            else terms + "?" * self.optional
        )


def serialize_wrapper(wrapper: Term, max_terms: int) -> str:
    """Serialize a wrapper to JSON, pruning the least frequent terms beyond ``max_terms``."""
    terms = [wrapper]
    for term in terms:
        terms.extend(term.children())
    pruned_ids = {
        id(term) for term in sorted(terms, key=lambda term: -term.seen)[max_terms:]
    }

    def serialize_term(term: Term) -> list:
        body = [
            [retained_terms, group.optional, group.repeated]
            for group in term.body
            if (
                retained_terms := [
                    serialize_term(t)
                    for t in group.terms.values()
                    if id(t) not in pruned_ids
                ]
            )
        ]
        return [term.label, body, term.seen, term.chars, term.link_chars, term.digest]

    return json.dumps(serialize_term(wrapper), separators=(",", ":"))


def load(spelling: str) -> Term:
    """Deserialize a wrapper from the JSON produced by :func:`serialize_wrapper`."""

    def deserialize_term(label: str, body: list, *stats: int) -> Term:
        groups = [
            Group([deserialize_term(*fields) for fields in terms], *flags)
            for terms, *flags in body
        ]
        return Term(label, groups, *stats)

    return deserialize_term(*json.loads(spelling))


def _similarity_score(left: dict[str, set[str]], right: dict[str, set[str]]) -> float:
    """Return 0 if no label is shared, else 1 plus the best Jaccard similarity of child labels."""
    return max(
        (
            1
            + (
                len(left[label] & child_labels) / len(union)
                if (union := left[label] | child_labels)
                else 1
            )
            for label, child_labels in right.items()
            if label in left
        ),
        default=0,
    )


def _align(body: list[Group], outlines: list[dict[str, set[str]]]) -> list[int | None]:
    """Return each outline's group index in the best sequence alignment, or None if unmatched.

    A repeated group can match multiple outlines.
    """
    labels_match = (
        outline.keys() <= group.terms.keys() for group, outline in zip(body, outlines)
    )
    if len(body) == len(outlines) and all(labels_match):
        return list(range(len(body)))
    if len(body) == 1 and body[0].repeated:
        return [
            None if outline.keys().isdisjoint(body[0].terms) else 0
            for outline in outlines
        ]

    # scores[i][j] is the best score for aligning body[i:] with outlines[j:].
    scores = [[0.0] * (len(outlines) + 1) for _ in range(len(body) + 1)]
    matches = set()
    for i, group in reversed(list(enumerate(body))):
        group_outline = group.outline()
        row = scores[i]
        next_row = scores[i + 1]
        row_after_match = row if group.repeated else next_row
        for j in reversed(range(len(outlines))):
            row[j] = max(next_row[j], row[j + 1])
            if (
                gain := _similarity_score(group_outline, outlines[j])
            ) and gain + row_after_match[j + 1] >= row[j]:
                row[j] = gain + row_after_match[j + 1]
                matches.add((i, j))

    alignment, i = [], 0
    for j in range(len(outlines)):
        while (
            i < len(body) and (i, j) not in matches and scores[i][j] > scores[i][j + 1]
        ):
            i += 1
        alignment.append(i if (i, j) in matches else None)
        i += (i, j) in matches and not body[i].repeated
    return alignment


def _merge_bodies(left: list[Group], right: list[Group]) -> list[Group]:
    alignment = _align(left, [group.outline() for group in right])
    merged, next_index = [], 0
    for group, index in zip(right, alignment):
        if index is None:
            group.optional = True
            merged.append(group)
        else:
            left[index].optional |= group.optional
            left[index].absorb(group)
            merged += left[next_index : index + 1]
            next_index = index + 1
    merged += left[next_index:]

    unmatched = [
        g for index, g in enumerate(left) if not g.optional and index not in alignment
    ]
    for group in unmatched:
        group.optional = True
    return (
        _limit_body_width(_collapse_repeats(merged))
        if unmatched or None in alignment
        else merged
    )


def _limit_body_width(body: list[Group]) -> list[Group]:
    """Limit the number of groups in a body to bound the cost of alignment."""
    if len(body) > _MAX_BODY_GROUPS:
        body = _collapse_repeats(body, always=True)
    return [_to_repeated_group(body)] if len(body) > _MAX_BODY_GROUPS else body


def _collapse_repeats(body: list[Group], always: bool = False) -> list[Group]:
    """Collapse consecutive repeats whose count is known to vary, or all of them if ``always``."""
    collapsed: list[Group] = []
    for group in body:
        collapsed.append(group)
        while suffix_length := _repeated_suffix_length(collapsed, always):
            collapsed[-suffix_length:] = [
                _to_repeated_group(collapsed[-suffix_length:])
            ]
    return collapsed


def _repeated_suffix_length(body: list[Group], always: bool) -> int:
    """Count trailing groups that form a repeat: ``x y x y``, or ``x y x`` with ``y`` optional."""

    def is_similar(first: Group, second: Group) -> bool:
        return _similarity_score(first.outline(), second.outline()) > 1

    def can_collapse(groups: list[Group]) -> bool:
        return always or all(group.optional or group.repeated for group in groups)

    for size in range(1, min(_MAX_REPEAT_LENGTH + 1, len(body))):
        first, *middle, last = body[-size - 1 :]
        if (
            (can_collapse([first]) or can_collapse([last]))
            and can_collapse(middle)
            and is_similar(first, last)
        ):
            return size + 1
        previous = body[-2 * size : -size]
        suffix = body[-size:]
        if (
            len(previous) == size
            and (can_collapse(previous) or can_collapse(suffix))
            and all(map(is_similar, previous, suffix))
        ):
            return 2 * size
    return 0


def _to_repeated_group(groups: list[Group]) -> Group:
    repeated_group = Group(
        [], optional=all(group.optional for group in groups), repeated=True
    )
    for group in groups:
        repeated_group.absorb(group)
    return repeated_group
