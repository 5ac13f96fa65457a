"""Identify a host's page templates from markup structure alone."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

from starwright.llm.markup import HEADING_TAGS, Element, Label


class TemplateSignatures(NamedTuple):
    """Signatures for grouping a host's pages, from most to least specific.

    Pages with the same ``layout`` have the same element paths, ignoring order and repetition.
    Pages with the same ``frame`` have the same top-level elements and the same paths to their
    highest-level headings. All pages share the same ``site``.
    """

    layout: str
    frame: str
    site: str = ""

    @classmethod
    def of_page(cls, page: Element) -> TemplateSignatures:
        """Compute the signatures of a parsed page."""
        paths = set(_iter_label_paths(page))
        top_heading = min(
            HEADING_TAGS.intersection(path[-1].tag for path in paths), default=None
        )
        frame_paths = {
            path for path in paths if len(path) == 1 or path[-1].tag == top_heading
        }
        return cls(_hash_paths(paths), _hash_paths(frame_paths))


def _iter_label_paths(
    element: Element, parent_path: tuple[Label, ...] = ()
) -> Iterator[tuple[Label, ...]]:
    for child in element.content:
        if isinstance(child, Element):
            yield (path := (*parent_path, child.label))
            yield from _iter_label_paths(child, path)


def _hash_paths(paths: set[tuple[Label, ...]]) -> str:
    lines = sorted(" ".join(map(".".join, path)) for path in paths)
    return blake2b("\n".join(lines).encode(), digest_size=8).hexdigest()
