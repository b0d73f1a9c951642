"""Map a page's elements to its site style tree and prune boilerplate to extract the main text."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping

from xxhash import xxh3_64_intdigest

from phreatic.llm.dom import HEADING_TAGS, INLINE_TAGS, Element, Page

# Tags and class name tokens that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header hidden masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Tokens that describe position or presentation rather than content, such as "left" in "sidebar-left".
LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container content entry form icons inline inner item "
    "left links list main outer page post posts primary reader right secondary section site slot top unit user wrap "
    "wrapper".split()
)
# Elements marked with one of these tokens are never the main article, even if they use article markup.
_NON_ARTICLE_WORDS = frozenset("comment comments hidden replies".split())
# Prefixes of class names that describe the page rather than the element itself, such as "has-sidebar".
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_TEXT_BLOCK_TAGS = HEADING_TAGS | {
    "p",
    "li",
    "dt",
    "dd",
    "tr",
    "td",
    "th",
    "caption",
    "figcaption",
    "blockquote",
    "pre",
}
_PROSE_TAGS = _TEXT_BLOCK_TAGS | {"ul", "ol", "dl", "table", "thead", "tbody"}
# Siblings with the same tag and names are distinguished by position, except for these body text tags.
_BODY_TEXT_TAGS = _TEXT_BLOCK_TAGS - {"tr", "td"}
_DIGITS_PATTERN = re.compile(r"[0-9]+")


def compute_node_keys(page: Page, host: str) -> list[int]:
    """Return each element's style tree node key, a hash of the host and its path of tags, names and positions."""
    keys = [_hash_text(host)]
    sibling_counts = Counter()
    for element in page.elements[1:]:
        key = keys[element.parent]
        label = " ".join((element.tag, *element.names))
        if element.tag not in INLINE_TAGS:
            sibling_counts[element.parent, label] += element.tag not in _BODY_TEXT_TAGS
            key = _hash_text(f"{sibling_counts[element.parent, label]} {label}", key)
        keys.append(key)
    return keys


def compute_template_key(keys: list[int]) -> int:
    """Return a key shared by all pages that have the same set of nodes."""
    return _hash_text(repr(sorted(set(keys))))


def extract_node_features(
    page: Page, keys: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(node, feature, n_chars)`` for each node's child layout (0 characters) and each of its distinct texts."""
    children: dict[int, dict[int, None]] = {key: {} for key in keys}
    for element, key in zip(page.elements, keys):
        if key != keys[element.parent]:
            children[keys[element.parent]][key] = None
    yield from ((key, _hash_text(repr(layout)), 0) for key, layout in children.items())
    texts = {
        (keys[idx], _DIGITS_PATTERN.sub("0", text.strip()))
        for idx, text in page.runs
        if not text.isspace()
    }
    yield from ((key, _hash_text(text), len(text)) for key, text in texts if text)


def select_main_text(
    page: Page,
    keys: list[int],
    importance: Mapping[int, float],
    threshold: float,
    hints: bool,
) -> str:
    """Return the text of subtrees whose importance is at least ``threshold`` times that of the top-scoring node.

    Nodes missing from ``importance`` default to 1. Plain paragraphs, lists and tables are kept or dropped with their
    enclosing article, so a sentence repeated across many articles is not removed. With ``hints``, subtrees that the
    markup identifies as outside the article have importance 0. Ties for the top score go to the first node.
    """
    elements = page.elements
    text_lengths = [0] * len(elements)
    for idx, text in page.runs:
        text_lengths[idx] += len(text.strip())
    boilerplate = (
        _flag_boilerplate(elements, text_lengths) if hints else [False] * len(elements)
    )

    scores = dict.fromkeys(keys, 0.0)
    for element, key, length, is_boilerplate in zip(
        elements, keys, text_lengths, boilerplate
    ):
        scores[key] += (
            0
            if is_boilerplate or element.in_link
            else length * (importance.get(key, 1.0) + 0.01)
        )
    top_key = max(scores, key=scores.get)
    cutoff = threshold * importance.get(top_key, 1.0)
    articles = (
        _find_article_elements(elements, keys, boilerplate, top_key) if hints else set()
    )
    top_indices = [idx for idx, key in enumerate(keys) if key == top_key]
    content_roots = articles | {
        elements[idx].parent if elements[idx].tag in _BODY_TEXT_TAGS else idx
        for idx in top_indices
    }

    keep = [True]
    in_article = [not articles]
    is_prose = [0 in content_roots]
    for idx, element in enumerate(elements[1:], 1):
        is_plain = (
            element.tag in INLINE_TAGS
            or element.tag == "h1"
            or element.tag in _PROSE_TAGS
            and not element.names
        )
        is_prose.append(idx in content_roots or is_plain and is_prose[element.parent])
        in_article.append(idx in articles or in_article[element.parent])
        keep.append(
            keep[element.parent]
            and not boilerplate[idx]
            and (is_prose[idx] or importance.get(keys[idx], 1.0) >= cutoff)
        )
    fragments = (
        text if keep[idx] and in_article[idx] else " " * text.isspace()
        for idx, text in page.runs
    )
    return " ".join("".join(fragments).split())


def _flag_boilerplate(elements: list[Element], text_lengths: list[int]) -> list[bool]:
    """Flag each element that is inside a link list or a subtree marked as boilerplate.

    If a flagged article element has more non-link text than all unflagged elements combined, it is treated as the
    main article, and markers on it and its ancestors are ignored.
    """
    chars = text_lengths.copy()
    link_chars = [
        length * element.in_link for element, length in zip(elements, text_lengths)
    ]
    subtree_tags = [
        {element.tag} if element.tag in ("h1", "p", "main") else set()
        for element in elements
    ]
    for idx in range(len(elements) - 1, 0, -1):
        parent = elements[idx].parent
        chars[parent] += chars[idx]
        link_chars[parent] += link_chars[idx]
        subtree_tags[parent] |= subtree_tags[idx]

    marked = [False]
    in_article = [False]
    in_pre = [False]
    is_excluded = [False]
    for idx, element in enumerate(elements[1:], 1):
        in_article.append(_is_article(element) or in_article[element.parent])
        in_pre.append(element.tag == "pre" or in_pre[element.parent])
        markers = (
            set()
            if in_pre[idx]
            else _get_boilerplate_markers(
                element, in_article[idx], "p" in subtree_tags[idx]
            )
        )
        is_excluded.append(
            is_excluded[element.parent] or not markers.isdisjoint(_NON_ARTICLE_WORDS)
        )
        is_menu = (
            element.tag not in INLINE_TAGS
            and element.tag not in _TEXT_BLOCK_TAGS
            and link_chars[idx] > 0.7 * chars[idx]
        )
        has_most_text = 2 * (chars[idx] - link_chars[idx]) > chars[0] - link_chars[0]
        wraps_article = (
            "main" in subtree_tags[idx]
            or "h1" in subtree_tags[idx]
            and (in_article[idx] or "p" in subtree_tags[idx] and has_most_text)
        )
        marked.append(
            (bool(markers) or is_menu and "p" not in subtree_tags[idx])
            and not wraps_article
        )

    boilerplate = _propagate_to_descendants(elements, marked)
    content_chars = sum(
        length
        for element, length, flagged in zip(elements, text_lengths, boilerplate)
        if not flagged and not element.in_link
    )
    candidates = (
        idx
        for idx, flagged in enumerate(boilerplate)
        if flagged and _is_article(elements[idx]) and not is_excluded[idx]
    )
    idx = max(candidates, key=lambda idx: chars[idx] - link_chars[idx], default=0)
    if not idx or chars[idx] - link_chars[idx] <= content_chars:
        return boilerplate
    while idx:
        marked[idx], idx = False, elements[idx].parent
    return _propagate_to_descendants(elements, marked)


def _propagate_to_descendants(elements: list[Element], flags: list[bool]) -> list[bool]:
    flags = flags.copy()
    for idx, element in enumerate(elements):
        flags[idx] |= flags[element.parent]
    return flags


def _find_article_elements(
    elements: list[Element], keys: list[int], boilerplate: list[bool], top_key: int
) -> set[int]:
    """Return the indices of the innermost article elements that enclose an ``h1`` or the top-scoring node.

    If there are none, fall back to the smallest subtree containing both, plus its matching siblings.
    """
    nearest_article = [0]
    anchor_counts = [int(keys[0] == top_key)]
    for idx, element in enumerate(elements[1:], 1):
        nearest_article.append(
            idx if _is_article(element) else nearest_article[element.parent]
        )
        anchor_counts.append(
            not boilerplate[idx] and (element.tag == "h1" or keys[idx] == top_key)
        )
    anchor_indices = [idx for idx, is_anchor in enumerate(anchor_counts) if is_anchor]
    articles = {nearest_article[idx] for idx in anchor_indices} - {0}
    if articles or all(keys[idx] == top_key for idx in anchor_indices):
        return articles
    for idx in range(len(elements) - 1, 0, -1):
        if anchor_counts[idx] == len(anchor_indices):
            return {
                sibling
                for sibling, element in enumerate(elements)
                if element == elements[idx]
            }
        anchor_counts[elements[idx].parent] += anchor_counts[idx]
    return set()


def _get_boilerplate_markers(
    element: Element, in_article: bool, has_paragraph: bool
) -> set[str]:
    """Return the tag and name tokens that mark an element as boilerplate.

    Only "hidden" counts for headings and inline elements, because their names are often derived from their text. The
    same is true of article sections, so names with other content words, such as "social-security", are ignored there.
    A header inside the article is not boilerplate.
    """
    markers = {element.tag} & BOILERPLATE_TAGS
    for name in element.names:
        words = set(re.split("[-_]", name.rstrip("0123456789"))) - {""}
        is_content_name = (
            in_article
            and has_paragraph
            and words - BOILERPLATE_WORDS - LAYOUT_WORDS
            and not words & _NON_ARTICLE_WORDS
        )
        if not is_content_name and not name.startswith(_MODIFIER_PREFIXES):
            markers |= words & BOILERPLATE_WORDS
    if element.tag in HEADING_TAGS or element.tag in INLINE_TAGS:
        return markers & {"hidden"}
    return markers - {"header"} if in_article else markers


def _is_article(element: Element) -> bool:
    return (
        element.tag in ("article", "main")
        or "article" in element.names
        or "main" in element.names
    )


def _hash_text(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
