"""Wrappers: union-free regular expressions over page markup (Crescenzi, Mecca, Merialdo, 2001).

A single page is a trivial wrapper. Aligning two wrappers produces one that generalizes both: text
mismatches become slots, tag mismatches become optional terms, and consecutive terms with the same
structure become a repeated term. Wrappers can therefore be induced independently and then merged.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple
from zlib import crc32

from starwright.llm.markup import TextBlock, Element, Label

TEXT, GROUP = Label("#text"), Label("#group")

# Maximum number of sibling terms in a repeated group.
_MAX_GROUP_LENGTH = 4


class Slot(NamedTuple):
    """Statistics for a text position, aggregated over the ``pages`` that contain it.

    ``constant`` is the text's checksum if it is the same on all those pages, otherwise None.
    ``blocks`` holds the numbers of the current page's blocks that fill the slot.
    """

    pages: int
    chars: int
    link_chars: int
    constant: int | None
    blocks: tuple[int, ...] = ()


class Term(NamedTuple):
    """An element with its ``body``, a group of siblings, or a text ``slot``."""

    label: Label
    body: Sequence[Term] = ()
    slot: Slot | None = None
    optional: bool = False
    repeated: bool = False

    def walk(self) -> Iterator[Term]:
        """Yield this term and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack.extend(reversed(term.body))

    def __str__(self) -> str:
        body = " ".join(map(str, self.body))
        if self.slot:
            pattern = "#slot" if self.slot.constant is None else "#constant"
        elif self.label == GROUP:
            pattern = f"({body})"
        else:
            pattern = f"{'.'.join(filter(None, self.label[:2]))}[{body}]"
        return pattern + ("", "?", "+", "*")[self.optional + 2 * self.repeated]


class Wrapper(NamedTuple):
    """A markup expression and the number of ``pages`` it covers."""

    pages: int
    root: Term

    @classmethod
    def of_page(cls, page: Element, track_blocks: bool = False) -> Wrapper:
        """Build a single-page wrapper. With ``track_blocks``, slots record their block numbers."""
        return cls(1, _build_term(page, track_blocks))

    def merged(self, other: Wrapper) -> Wrapper:
        """Return a wrapper that covers the pages of both wrappers."""
        return Wrapper(
            self.pages + other.pages,
            _merge_terms(self.root, other.root, same_page=False),
        )

    def to_json(self) -> str:
        """Serialize the wrapper to compact JSON."""
        return json.dumps(self, separators=(",", ":"))

    @classmethod
    def from_json(cls, serialized: str) -> Wrapper:
        """Deserialize a wrapper from the output of ``to_json``."""

        def parse_term(
            label: list, body: list, slot: list | None, *quantifiers: bool
        ) -> Term:
            children = [parse_term(*fields) for fields in body]
            return Term(
                Label(*label), children, slot and Slot(*slot[:-1]), *quantifiers
            )

        pages, root = json.loads(serialized)
        return cls(pages, parse_term(*root))


def _build_term(node: Element | TextBlock, track_blocks: bool) -> Term:
    if isinstance(node, Element):
        return Term(
            node.label,
            _collapse_repeats(
                [_build_term(child, track_blocks) for child in node.content]
            ),
        )
    block_numbers = (node.number,) if track_blocks else ()
    checksum = crc32(node.text.encode())
    return Term(
        TEXT, (), Slot(1, len(node.text), node.link_chars, checksum, block_numbers)
    )


def _structural_signature(term: Term) -> tuple:
    """Return the labels up to two levels below a term and on the path from it to its first leaf."""
    current, path = term, [term.label]
    while current.body:
        current = current.body[0]
        path.append(current.label)
    descendant_labels = (
        node.label for child in term.body for node in (child, *child.body)
    )
    return frozenset(descendant_labels), *path


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse each run of siblings or sibling groups with equal signatures into a repeated term."""
    for period in range(1, _MAX_GROUP_LENGTH + 1):
        if len(terms) < 2 * period:
            break
        signatures, collapsed, start = list(map(_structural_signature, terms)), [], 0
        while start < len(terms):
            end = start + period
            while signatures[end : end + period] == signatures[start : start + period]:
                end += period
            if end == start + period:
                collapsed.append(terms[start])
                start += 1
            else:
                repetitions = [
                    _group_terms(terms[i : i + period])
                    for i in range(start, end, period)
                ]
                collapsed.append(
                    _merge_repetitions(repetitions)._replace(repeated=True)
                )
                start = end
        terms = collapsed
    return terms


def _group_terms(terms: Sequence[Term]) -> Term:
    return terms[0] if len(terms) == 1 else Term(GROUP, terms)


def _merge_repetitions(repetitions: list[Term]) -> Term:
    if len(repetitions) == 1:
        return repetitions[0]
    mid = len(repetitions) // 2
    return _merge_terms(
        _merge_repetitions(repetitions[:mid]),
        _merge_repetitions(repetitions[mid:]),
        same_page=True,
    )


def _merge_terms(left: Term, right: Term, same_page: bool) -> Term:
    """Merge two terms with the same label into one that generalizes both."""
    quantifiers = left.optional or right.optional, left.repeated or right.repeated
    if left.slot:
        return Term(
            TEXT, (), _merge_slots(left.slot, right.slot, same_page), *quantifiers
        )
    body = [
        _merge_terms(a, b, same_page) if a and b else (a or b)._replace(optional=True)
        for a, b in _align_terms(left.body, right.body)
    ]
    return Term(left.label, body, None, *quantifiers)


def _merge_slots(left: Slot, right: Slot, same_page: bool) -> Slot:
    if same_page:
        pages = 1
        constant = left.constant + right.constant
    else:
        pages = left.pages + right.pages
        constant = left.constant if left.constant == right.constant else None
    char_counts = left.chars + right.chars, left.link_chars + right.link_chars
    return Slot(pages, *char_counts, constant, left.blocks + right.blocks)


def _align_terms(left: Sequence[Term], right: Sequence[Term]) -> Iterator[tuple]:
    """Align terms in order, by signature and then by label. Pair unmatched terms with None."""
    if [term.label for term in left] == [term.label for term in right]:
        return zip(left, right, strict=True)
    key_funcs = [_structural_signature, lambda term: term.label]
    return _match_by_keys(
        _group_matching_siblings(left, right),
        _group_matching_siblings(right, left),
        key_funcs,
    )


def _match_by_keys(
    left: list[Term], right: list[Term], key_funcs: list
) -> Iterator[tuple]:
    if not (key_funcs and left and right):
        yield from ((term, None) for term in left)
        yield from ((None, term) for term in right)
        return
    key_func, *fallbacks = key_funcs
    matcher = SequenceMatcher(
        None, list(map(key_func, left)), list(map(key_func, right))
    )
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        segments = left[left_start:left_end], right[right_start:right_end]
        yield from (
            zip(*segments, strict=True)
            if opcode == "equal"
            else _match_by_keys(*segments, fallbacks)
        )


def _group_matching_siblings(
    terms: Sequence[Term], other_terms: Sequence[Term]
) -> list[Term]:
    """Group siblings that match a single repetition of a group in ``other_terms``."""
    group_labels = {
        tuple(child.label for child in term.body)
        for term in other_terms
        if term.label == GROUP
    }
    labels, result, start = tuple(term.label for term in terms), [], 0
    while start < len(terms):
        spans = range(_MAX_GROUP_LENGTH, 1, -1)
        span = next((n for n in spans if labels[start : start + n] in group_labels), 1)
        result.append(_group_terms(terms[start : start + span]))
        start += span
    return result
