"""Extract a page's main text by selecting the wrapper slots that contain its article.

Slots are weighted by their average text length across the host's pages, so short articles are found
in the same position as long ones. Text that is constant across most of the host's pages is treated
as template text, unless it is a heading within the article.
"""

from __future__ import annotations

from collections.abc import Callable

from starwright.llm.markup import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    MAIN,
    parse_page,
)
from starwright.llm.wrappers import GROUP, TEXT, Slot, Term, Wrapper

_HEADLINE_TAG = "h1"

# Body text elements, which are never selected as the article container.
_PROSE_TAGS = HEADING_TAGS | {
    TEXT.tag,
    GROUP.tag,
    "blockquote",
    "dl",
    "figure",
    "ol",
    "p",
    "pre",
    "ul",
}

# Elements that label the content that follows them.
_CAPTION_TAGS = HEADING_TAGS | {"caption", "dt", "th"}

_MIN_TEMPLATE_PAGES = 3
_MAX_LINK_DENSITY = 0.8

# Minimum share of the enclosing weight for a container to be selected as the article: with
# semantic markup, with the headline, and by weight alone.
_MARKED_SHARE = 0.2
_HEADED_SHARE = 0.15
_UNMARKED_SHARE = 0.5

# Weight of repeated containers, such as reader comments and teasers, relative to body text.
_RECORD_DISCOUNT = 0.25


def extract_main_text(html: str, wrapper: Wrapper | None = None) -> str:
    """Return article blocks in page order, one per line. Without a wrapper, use the page alone."""
    tree, blocks = parse_page(html)
    page_wrapper = Wrapper.of_page(tree, track_blocks=True)
    host_wrapper = wrapper.merged(page_wrapper) if wrapper else page_wrapper
    populated = _remove_terms(
        host_wrapper.root, lambda term: bool(term.slot) and not term.slot.blocks
    )
    content = _remove_terms(
        populated, lambda term: _is_boilerplate(term, populated) or _is_menu(term)
    )
    non_template = _remove_terms(
        content, lambda term: bool(term.slot) and _is_template(term.slot, host_wrapper)
    )
    article = _find_article(non_template if non_template.body else content)
    semantic_article = _find_by_role(content, ARTICLE)
    # If most of the marked-up article is constant, the host's pages are duplicates of one another.
    if (
        semantic_article
        and _mean_non_link_chars(article) < _mean_non_link_chars(semantic_article) / 2
    ):
        article = _find_article(content)
    block_indices = _with_captions(
        _get_block_indices(article),
        _get_block_indices(*_find_by_tags(content, *_CAPTION_TAGS)),
    )
    return "\n".join(blocks[index].text for index in sorted(block_indices))


def _get_block_indices(*terms: Term) -> set[int]:
    return {index for term in terms for slot in _slots(term) for index in slot.blocks}


def _with_captions(article_indices: set[int], caption_indices: set[int]) -> set[int]:
    """Add runs of captions that follow the article's start and directly precede an article block."""
    start = min(article_indices, default=0)
    selected = set(article_indices)
    for index in sorted(caption_indices, reverse=True):
        if index > start and index + 1 in selected:
            selected.add(index)
    return selected


def _slots(term: Term) -> list[Slot]:
    return [node.slot for node in term.walk() if node.slot]


def _find_by_tags(term: Term, *tags: str) -> list[Term]:
    return [node for node in term.walk() if node.label.tag in tags]


def _mean_non_link_chars(term: Term) -> float:
    """Return the term's weight: mean non-link characters per page, discounting repeated records."""
    if term.slot:
        return (term.slot.chars - term.slot.link_chars + 1) / term.slot.pages
    is_record = (
        term.repeated and term.label.tag not in _PROSE_TAGS and len(term.body) > 1
    )
    return sum(map(_mean_non_link_chars, term.body)) * (
        _RECORD_DISCOUNT if is_record else 1
    )


def _remove_terms(term: Term, predicate: Callable[[Term], bool]) -> Term:
    """Return the term without descendants that match ``predicate`` or become empty as a result."""
    children = (
        t if t.slot else _remove_terms(t, predicate)
        for t in term.body
        if not predicate(t)
    )
    return Term(term.label, [t for t in children if t.slot or t.body], None, *term[3:])


def _is_boilerplate(term: Term, page: Term) -> bool:
    """Check for boilerplate markup, unless it encloses the article (e.g. a page-wide form)."""
    if term.label.role != FURNITURE:
        return False
    if not _find_by_tags(term, _HEADLINE_TAG, MAIN, ARTICLE):
        return True
    inside, outside = (
        _remove_terms(t, lambda node: node.label.role == FURNITURE)
        for t in (term, page)
    )
    has_main_markup = _find_by_tags(inside, _HEADLINE_TAG, MAIN) or not _find_by_tags(
        outside, _HEADLINE_TAG, MAIN, ARTICLE
    )
    return not (
        has_main_markup and _mean_non_link_chars(inside) > _mean_non_link_chars(outside)
    )


def _is_menu(term: Term) -> bool:
    if (
        term.slot
        or term.label.tag in HEADING_TAGS
        or term.label.tag in ("p", "li", "td")
    ):
        return False
    slots = _slots(term)
    is_link_dense = sum(s.link_chars for s in slots) > _MAX_LINK_DENSITY * sum(
        s.chars for s in slots
    )
    return is_link_dense and not _find_by_tags(term, _HEADLINE_TAG, "p", ARTICLE)


def _is_template(slot: Slot, host_wrapper: Wrapper) -> bool:
    """Check whether the slot has constant text and appears on most of the host's pages.

    The comparison is strict because the current page was usually already counted during training.
    """
    is_common = slot.pages > max(_MIN_TEMPLATE_PAGES, host_wrapper.pages / 2)
    return is_common and slot.constant is not None


def _find_by_role(page: Term, role: str) -> Term | None:
    """Return the highest-weight term with ``role``, preferring terms that contain a headline."""
    candidates = [term for term in page.walk() if term.label.role == role]
    if with_headline := [
        term for term in candidates if _find_by_tags(term, _HEADLINE_TAG)
    ]:
        return max(with_headline, key=_mean_non_link_chars)
    best = max(candidates, key=_mean_non_link_chars, default=None)
    return (
        best
        if best
        and _mean_non_link_chars(best) >= _MARKED_SHARE * _mean_non_link_chars(page)
        else None
    )


def _find_article(page: Term) -> Term:
    """Return the marked-up article, or else the innermost qualifying container and its headline."""
    if semantic_article := _find_by_role(page, ARTICLE):
        # Per the HTML spec, nested articles represent comments on the outer article.
        without_comments = _remove_terms(
            semantic_article,
            lambda t: t.label.role == ARTICLE and not _find_by_tags(t, _HEADLINE_TAG),
        )
        return _strip_headers(
            (
                without_comments
                if _find_by_tags(without_comments, "p")
                else semantic_article
            ),
            keep_headings=True,
        )
    container, headline = _find_by_role(page, MAIN) or page, []
    while (
        index := _find_main_child_index(container, outermost=container is page)
    ) is not None:
        is_nested = container is not page
        preceding_siblings = (
            t for t in container.body[:index] if is_nested or t.label.role != HEADER
        )
        container = container.body[index]
        preceding_headlines = [
            heading
            for term in preceding_siblings
            for heading in _find_by_tags(term, _HEADLINE_TAG)
        ]
        headline = (
            []
            if _find_by_tags(container, _HEADLINE_TAG)
            else preceding_headlines[-1:] or headline
        )
    return Term(
        GROUP,
        [*headline, _strip_headers(container, keep_headings=container is not page)],
    )


def _find_main_child_index(parent: Term, outermost: bool) -> int | None:
    """Return the index of the single child that contains the article, if there is one."""
    weights = list(map(_mean_non_link_chars, parent.body))
    tags = [term.label.tag for term in parent.body]
    container_indices = [
        index for index, tag in enumerate(tags) if tag not in _PROSE_TAGS
    ]
    for index in container_indices:
        child = parent.body[index]
        if child.label.role != HEADER and (
            headlines := _find_by_tags(child, _HEADLINE_TAG)
        ):
            if weights[index] - sum(
                map(_mean_non_link_chars, headlines)
            ) > _HEADED_SHARE * sum(weights):
                return index
    index = max(container_indices, key=weights.__getitem__, default=None)
    if index is None or weights[index] <= _UNMARKED_SHARE * sum(weights):
        return None
    child = parent.body[index]
    is_paragraph = child.repeated or all(node.slot for node in child.body)
    has_continuation = (
        _HEADLINE_TAG in tags and sum(t.label == child.label for t in parent.body) > 1
    )
    is_body_text = "p" in tags and (_HEADLINE_TAG in tags or not outermost)
    return None if is_paragraph or has_continuation or is_body_text else index


def _strip_headers(term: Term, keep_headings: bool) -> Term:
    """Remove headers, optionally keeping their headings (for article headers, not page headers)."""
    if term.label.role == HEADER:
        return Term(GROUP, _find_by_tags(term, *HEADING_TAGS) if keep_headings else [])
    return term._replace(
        body=[_strip_headers(child, keep_headings) for child in term.body]
    )
