"""Main content extraction for an HTML page, given the subtrees that recur across pages of the same host."""

import re
from collections.abc import Callable, Collection, Iterator

from deskmart.llm.html_tree import Node, HtmlTreeParser

# Tags, ARIA roles and class or id words that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sharing sidebar social sponsor sponsored subscribe""".split()
)
_ARTICLE_NAMES = re.compile(
    r"\b(?:article|entry|post|story)[-_]?(?:body|content|text)\b", re.IGNORECASE
)

# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER_CLASSES = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_MAX_LINK_DENSITY = 0.6


def read_page(html: str) -> list[Node]:
    """Parse an HTML page into a list of nodes."""
    return HtmlTreeParser(html, _has_boilerplate_attributes).nodes


def main_text(
    nodes: list[Node], recurring: Collection[int] = (), sitewide: Collection[int] = ()
) -> tuple[str, int]:
    """Return the article's text blocks, separated by blank lines, and the number of template subtrees removed.

    A subtree is part of the site template if its digest is in `recurring`. Articles can also share
    passages, so inside the article the digest must be in `sitewide`. Boilerplate too infrequent to
    detect this way, such as on a single-page host, is identified by its markup.
    """
    article_roots = _declared_articles(nodes)
    in_article, containers = _find_article_region(nodes, article_roots, recurring)

    def is_template(idx: int) -> bool:
        return idx not in containers and nodes[idx].digest in (
            sitewide if idx in in_article else recurring
        )

    template_roots = set(_outermost(nodes, is_template))

    def should_skip(idx: int) -> bool:
        node = nodes[idx]
        is_outside_article = idx not in in_article and idx not in containers
        is_navigation = is_outside_article and (_is_header(node) or _is_link_list(node))
        return idx in template_roots or is_navigation or _is_boilerplate(nodes, idx)

    blocks = [idx for idx in _walk(nodes, should_skip) if nodes[idx].text]
    return "\n\n".join(
        nodes[idx].text for idx in blocks if not article_roots or idx in in_article
    ), len(template_roots)


def _declared_articles(nodes: list[Node]) -> list[int]:
    """Return the indices of elements marked as main content by an `article` or `main` tag or role.

    If any contain a headline, keep only those and the longest one; the rest are treated as teasers.
    """
    candidates = [
        idx
        for idx in _walk(nodes, lambda idx: _is_boilerplate(nodes, idx))
        if nodes[idx].chars
    ]
    for tag in ("article", "main"):
        matches = [
            idx
            for idx in candidates
            if tag in (nodes[idx].tag, nodes[idx].attributes.get("role"))
        ]
        if matches:
            longest = max(matches, key=lambda idx: nodes[idx].chars)
            with_headline = {idx for idx in matches if nodes[idx].has_headline}
            return list(
                _outermost(
                    nodes,
                    (
                        with_headline | {longest} if with_headline else set(matches)
                    ).__contains__,
                )
            )
    return []


def _find_article_region(
    nodes: list[Node], article_roots: list[int], recurring: Collection[int]
) -> tuple[set[int], set[int]]:
    """Return the indices of the nodes inside the article and of its containers (its roots and their ancestors)."""
    roots = article_roots or [_find_best_container(nodes, recurring)]
    in_article, containers = set(), set()
    for root in roots:
        if article_roots or _ARTICLE_NAMES.search(
            _element_names(nodes[root].attributes)
        ):
            in_article.update(range(root + 1, nodes[root].end))
        else:
            # A container without article markup may also include site widgets, so count only its body text.
            in_article.update(_walk(nodes, lambda idx: _is_box(nodes[idx]), root))
        while root >= 0 and root not in containers:
            containers.add(root)
            root = nodes[root].parent
    return in_article, containers


def _find_best_container(nodes: list[Node], recurring: Collection[int]) -> int:
    """Return the index of the element with the most non-recurring paragraph text, breaking ties by total text."""
    scores = {0: (0, 0)}
    for idx in _walk(
        nodes, lambda idx: _is_boilerplate(nodes, idx) or _is_header(nodes[idx])
    ):
        block = nodes[idx]
        if block.text:
            container = (
                nodes[block.parent].parent
                if nodes[block.parent].tag == "p"
                else block.parent
            )
            unique, total = scores.get(container, (0, 0))
            chars = block.chars - block.link_chars
            scores[container] = (
                unique + chars * (nodes[block.parent].digest not in recurring),
                total + chars,
            )
    return max(scores, key=scores.get)


def _walk(
    nodes: list[Node], should_skip: Callable[[int], bool], root: int = 0
) -> Iterator[int]:
    """Yield the indices of the descendants of `root` in document order, pruning subtrees that match `should_skip`."""
    idx = root + 1
    while idx < nodes[root].end:
        if should_skip(idx):
            idx = nodes[idx].end
        else:
            yield idx
            idx += 1


def _outermost(nodes: list[Node], predicate: Callable[[int], bool]) -> Iterator[int]:
    end = 0
    for idx, node in enumerate(nodes):
        if idx >= end and predicate(idx):
            yield idx
            end = node.end


def _is_boilerplate(nodes: list[Node], idx: int) -> bool:
    node = nodes[idx]
    if node.tag in _BOILERPLATE_TAGS:
        return True
    if node.tag != "form" and not (
        node.attributes and _has_boilerplate_attributes(node.attributes)
    ):
        return False
    # Some sites wrap the whole page in a form, or in a container named after its layout.
    wraps_page = node.tag in ("body", "main") or (
        node.has_headline and 2 * node.chars > nodes[0].chars
    )
    return not wraps_page


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or bool(_INVISIBLE.search(attributes.get("style", "")))
        or not _BOILERPLATE_WORDS.isdisjoint(_name_words(attributes))
    )


def _is_box(node: Node) -> bool:
    return node.tag in ("div", "header") or _is_link_list(node)


def _is_header(node: Node) -> bool:
    return node.tag == "header" or "header" in _name_words(node.attributes)


def _is_link_list(node: Node) -> bool:
    return (
        not node.text
        and node.tag != "h1"
        and node.link_chars > _MAX_LINK_DENSITY * node.chars
    )


def _element_names(attributes: dict[str, str]) -> str:
    return " ".join(
        attributes[name] for name in ("class", "id", "itemprop") if name in attributes
    )


def _name_words(attributes: dict[str, str]) -> list[str]:
    return [
        word.lower()
        for word in _NAME_WORD.findall(
            _MODIFIER_CLASSES.sub("", _element_names(attributes))
        )
    ]
