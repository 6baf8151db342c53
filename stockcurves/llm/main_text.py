"""Extract a single page's article from the slots of its site's template.

Labels and weights are used to locate the article's slot. All content in that slot is kept, except
boilerplate that is explicitly declared in the markup or identified by the template: a notice, or an
element with a boilerplate hint, that appears on most of the pages containing the slot.
"""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from stockcurves.llm.html_blocks import (
    CONTAINERS,
    HEADINGS,
    ROOT_TAG,
    Block,
    BoilerplateLevel,
    Page,
    hash_token,
)

_SECTIONS = frozenset(["article", "main", "section"])
_PROSE_TAGS = HEADINGS | {"blockquote", "p", "pre"}
# Constant text in these tags is part of every article, like the heading "Ingredients" in recipes.
_OUTLINE_TAGS = frozenset("blockquote dl figure ol pre table ul".split())

_SENTENCE_ENDS = tuple(".!?…。")

# Headings that introduce a comments section, with an optional comment count.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader |user )?(?:comments|comentarios|commentaires|kommentare)(?: \(\d+\))?:?"
    r"|\d+ (?:comment|repl(?:y|ies)|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)

# The article search descends into a child that has at least this share of its parent's weight.
_DOMINANT_SHARE = 0.6
# Lower threshold for a child that contains the headline or is an ``article`` element.
_SIGNIFICANT_SHARE = 0.3
# Down-weight repeated records, such as comments and teasers, so they are chosen as a last resort.
_RECORD_WEIGHT = 0.1
# A boilerplate role containing the headline and this share of the page's text is a page wrapper.
_FRAME_SHARE = 0.8
# A role with less than this share of its text outside links is treated as a link list.
_PROSE_SHARE = 0.35


@dataclass
class Template:
    """A site's inferred template, empty by default.

    ``fixed`` holds the constant text tokens, ``slots`` each role's mean length of variable text per
    page, ``records`` the roles that repeat with multiple slots each, and ``pages`` the number of
    pages containing each token.
    """

    fixed: frozenset[int] = frozenset()
    slots: Mapping[int, float] = field(default_factory=dict)
    records: frozenset[int] = frozenset()
    pages: Mapping[int, int] = field(default_factory=dict)

    def comes_with(self, token: int, slot: int) -> bool:
        """Return whether ``token`` appears on most of the pages containing the role ``slot``."""
        return 2 * self.pages.get(token, 0) > self.pages.get(slot, 0)


def main_text(page: Page, template: Template) -> str:
    """Return the headline and the blocks of the page's main slot, one per line."""
    boilerplate = _find_boilerplate_roles(page)
    blocks = [block for block in page.blocks if block.role not in boilerplate]
    variable_blocks = [
        block for block in blocks if not _is_template_text(block, template)
    ]
    root = _find_main_slot(page, variable_blocks, template)
    if root is None:
        # Retry without the template: if all pages duplicate one article, it looks like constant text.
        template, variable_blocks = Template(), blocks
        root = _find_main_slot(page, blocks, template)

    slot_roles = _get_subtree_roles(page, [root])
    boilerplate = boilerplate - slot_roles | _find_slot_boilerplate(
        page, template, root, boilerplate & slot_roles
    )
    body = _get_slot_blocks(page, template, root, slot_roles - boilerplate)
    body += _find_slot_headings(page, boilerplate, slot_roles)
    if body and not any(page.roles[block.role].tag == "h1" for block in body):
        headline = _find_headline_before(page, template, boilerplate, body[0].position)
        body += headline + _find_adjacent_blocks(
            page, template, root, variable_blocks, headline
        )
    return "\n".join(
        block.text for block in sorted(set(body), key=lambda block: block.position)
    )


def _find_slot_boilerplate(
    page: Page, template: Template, root: int, candidates: set[int]
) -> set[int]:
    """Return the slot's ``candidates`` confirmed as boilerplate, along with their descendants.

    Frequency alone does not confirm a section with its own heading and paragraphs, since content
    like "Related work" may appear on every page.
    """
    if not candidates:
        return candidates
    heading_parents, paragraph_parents = set(), set()
    for block in page.blocks:
        role_info = page.roles[block.role]
        if role_info.tag in HEADINGS:
            heading_parents.add(role_info.parent)
        elif role_info.tag == "p" and block.unlinked_chars:
            paragraph_parents.add(role_info.parent)
    hinted = {role for role in candidates if page.roles[role].furniture} - (
        heading_parents & paragraph_parents
    )
    confirmed = {
        role
        for role in candidates
        if page.roles[role].furniture == BoilerplateLevel.DECLARED
    }
    confirmed |= {role for role in hinted if template.comes_with(role, root)}
    return _get_subtree_roles(page, confirmed | _find_comment_roles(page) & candidates)


def _get_slot_blocks(
    page: Page, template: Template, root: int, roles: set[int]
) -> list[Block]:
    """Return the blocks in ``roles`` of the slot ``root``, excluding site notices and menus.

    A constant heading is kept if any article content follows it.
    """
    blocks = [block for block in page.blocks if block.role in roles]
    outline_roles = _get_subtree_roles(
        page, (role for role in roles if page.roles[role].tag in _OUTLINE_TAGS)
    )
    notices = {
        block
        for block in blocks
        if _is_template_text(block, template)
        and block.role not in outline_roles
        and template.comes_with(hash_token(block.role, block.text), root)
    }
    content = [block for block in blocks if block not in notices]
    menu_roles = _find_menus(page, template, root, content)
    content = [block for block in content if block.role not in menu_roles]
    end = content[-1].position if content else 0
    headings = (block for block in notices if page.roles[block.role].tag in HEADINGS)
    return content + [block for block in headings if block.position < end]


def _find_menus(
    page: Page, template: Template, root: int, blocks: list[Block]
) -> set[int]:
    """Find link lists before or after all prose, unless the template shows they are infrequent.

    Returns no roles for an ``article`` element, since the markup already defines its boundaries.
    """
    if not blocks or page.roles[root].tag == "article":
        return set()
    link_roles = _find_link_lists(page, blocks, root)
    prose_positions = [
        block.position for block in blocks if block.role not in link_roles
    ] or [0]
    link_roles -= {
        block.role
        for block in blocks
        if prose_positions[0] < block.position < prose_positions[-1]
    }
    return {
        role
        for role in link_roles
        if root not in template.pages or template.comes_with(role, root)
    }


def _find_adjacent_blocks(
    page: Page,
    template: Template,
    root: int,
    variable_blocks: list[Block],
    headline: list[Block],
) -> list[Block]:
    """Find the lead text between the headline and the slot, and prose in their enclosing element."""
    parent = page.roles[root].parent
    slot_start = page.roles[root].position
    block_counts = Counter(block.role for block in variable_blocks)
    excluded_roles = _get_subtree_roles(
        page, {root, *template.records, *_find_record_roles(page, block_counts)}
    )
    excluded_roles |= _find_link_lists(page, variable_blocks, parent)
    adjacent_roles = set()
    if parent is not None and page.roles[parent].tag != ROOT_TAG:
        adjacent_roles = _get_subtree_roles(page, [parent])
        if not headline or headline[0].role not in adjacent_roles:
            adjacent_roles = {
                role for role in adjacent_roles if page.roles[role].parent == parent
            }
    headline_position = headline[0].position if headline else -1
    return [
        block
        for block in variable_blocks
        if block.role not in excluded_roles and block.position > headline_position
        if (headline and block.position < slot_start)
        or (block.role in adjacent_roles and page.roles[block.role].tag in _PROSE_TAGS)
    ]


def _find_main_slot(page: Page, blocks: list[Block], template: Template) -> int | None:
    """Return the deepest role containing most of the variable text, or None if there is no such text.

    Roles are weighted by their mean text length on the site, so a long aside cannot outweigh a short
    article. If no child dominates, one with the headline and a significant weight is chosen.
    """
    direct_weights = Counter()
    for block in blocks:
        direct_weights[block.role] += block.unlinked_chars
    record_roles = _get_subtree_roles(
        page, template.records | _find_record_roles(page, direct_weights)
    )
    for role in direct_weights:
        direct_weights[role] = template.slots.get(role, direct_weights[role]) * (
            _RECORD_WEIGHT if role in record_roles else 1
        )
    h1_counts = _sum_subtrees(
        page, Counter(role for role in direct_weights if page.roles[role].tag == "h1")
    )
    weights = _sum_subtrees(page, direct_weights)
    children = {}
    for role, role_info in page.roles.items():
        children.setdefault(role_info.parent, []).append(role)

    root = children[None][0]
    if not weights[root]:
        return None
    articles = [
        role for role, role_info in page.roles.items() if role_info.tag == "article"
    ]
    article = max(
        articles, key=lambda role: (h1_counts[role] > 0, weights[role]), default=None
    )
    if h1_counts[article] or weights[article] >= _SIGNIFICANT_SHARE * weights[root]:
        return article
    while child_roles := children.get(root):
        tags = {page.roles[role].tag for role in child_roles if weights[role]}
        best = max(child_roles, key=weights.__getitem__)
        min_share = _DOMINANT_SHARE
        if weights[best] < min_share * weights[root] and h1_counts[root]:
            best = max(
                child_roles, key=lambda role: (h1_counts[role] > 0, weights[role])
            )
            min_share = _SIGNIFICANT_SHARE
        is_article = "p" in tags and not tags.isdisjoint(HEADINGS)
        is_paragraph = page.roles[best].tag not in CONTAINERS or (
            "h1" in tags and best not in children
        )
        if is_article or is_paragraph or weights[best] < min_share * weights[root]:
            break
        root = best
    return root


def _find_record_roles(page: Page, text_roles: Counter) -> frozenset[int]:
    """Detect records from a single page: repeated roles whose slots repeat equally often."""
    slot_counts = Counter()
    for role in text_roles:
        role_info = page.roles[role]
        if role_info.count > 1 and role_info.tag not in HEADINGS:
            slot_counts[role] += 1
            slot_counts[role_info.parent] += (
                page.roles[role_info.parent].count == role_info.count
            )
    return frozenset(role for role, count in slot_counts.items() if count > 1)


def _find_slot_headings(
    page: Page, boilerplate: set[int], slot_roles: set[int]
) -> list[Block]:
    """Find the slot's ``h1``, even if constant, and the headings and lead text in its own header."""

    def is_header_content(block: Block) -> bool:
        role_info = page.roles[block.role]
        if block.role not in boilerplate:
            return role_info.tag == "h1"
        header = page.roles[role_info.parent]
        is_header = header.tag == "header" or role_info.tag == "h1"
        is_lead = (
            role_info.tag == "p"
            and not role_info.furniture
            and block.text.endswith(_SENTENCE_ENDS)
        )
        return (
            (role_info.tag in HEADINGS or is_lead)
            and is_header
            and header.parent in sections
        )

    sections = {
        role for role in slot_roles - boilerplate if page.roles[role].tag in _SECTIONS
    }
    return [
        block
        for block in page.blocks
        if block.role in slot_roles and is_header_content(block)
    ]


def _find_headline_before(
    page: Page, template: Template, boilerplate: set[int], end: int
) -> list[Block]:
    """Find the last ``h1`` at or before ``end``, skipping any that is just the site name."""
    return [
        block
        for block in page.blocks
        if block.position <= end
        and page.roles[block.role].tag == "h1"
        and not _is_template_text(block, template)
        and (
            block.role not in boilerplate
            or template.slots.get(block.role)
            or (block.unlinked_chars and page.title.startswith(block.text))
        )
    ][-1:]


def _find_boilerplate_roles(page: Page) -> set[int]:
    """Find the roles inside menus, ads and other boilerplate, using only the page's markup."""
    direct_chars, h1_counts = Counter(), Counter()
    for block in page.blocks:
        direct_chars[block.role] += block.unlinked_chars
        h1_counts[block.role] += page.roles[block.role].tag == "h1"
    chars, h1_counts, min_wrapper_chars = (
        _sum_subtrees(page, direct_chars),
        _sum_subtrees(page, h1_counts),
        _FRAME_SHARE * direct_chars.total(),
    )
    flagged_roles = {
        role
        for role, role_info in page.roles.items()
        if role_info.furniture
        and not (h1_counts[role] and chars[role] >= min_wrapper_chars)
    }
    roles_with_h1 = [role for role in page.roles if h1_counts[role]]
    if _get_subtree_roles(page, flagged_roles).issuperset(
        role for role in roles_with_h1 if page.roles[role].tag == "h1"
    ):
        articles = (
            role
            for role in roles_with_h1
            if page.roles[role].tag in ("article", "main")
        )
        flagged_roles -= _find_wrapper_roles(
            page, max(articles, key=chars.__getitem__, default=None)
        )
    return _get_subtree_roles(
        page, flagged_roles | _find_comment_roles(page).difference(roles_with_h1)
    )


def _find_wrapper_roles(page: Page, role: int | None) -> set[int]:
    """Find containers among ``role`` and its ancestors, whose labels may describe sibling content."""
    wrappers = set()
    while role is not None:
        if page.roles[role].tag in CONTAINERS:
            wrappers.add(role)
        role = page.roles[role].parent
    return wrappers


def _find_comment_roles(page: Page) -> set[int]:
    """Find a comments heading and the sibling roles that first appear after it.

    The heading must follow the headline and have a unique role. One that shares its role with other
    subheadings is part of the article.
    """
    after_headline = False
    for block in page.blocks:
        heading = page.roles[block.role]
        if heading.tag == "h1":
            after_headline = True
        elif after_headline and heading.tag in HEADINGS and heading.count == 1:
            if _COMMENTS_HEADING.fullmatch(block.text):
                return {
                    role
                    for role, role_info in page.roles.items()
                    if role_info.parent == heading.parent
                    and role_info.position >= heading.position
                }
    return set()


def _find_link_lists(page: Page, blocks: list[Block], root: int | None) -> set[int]:
    """Find roles with high link density, excluding headings and the slot's own paragraphs."""
    prose_scores = Counter()
    for block in blocks:
        role_info = page.roles[block.role]
        if role_info.tag not in HEADINGS and (role_info.tag, role_info.parent) != (
            "p",
            root,
        ):
            prose_scores[block.role] += block.unlinked_chars - _PROSE_SHARE * len(
                block.text
            )
    return {role for role, score in prose_scores.items() if score < 0}


def _is_template_text(block: Block, template: Template) -> bool:
    return bool(template.fixed) and hash_token(block.role, block.text) in template.fixed


def _sum_subtrees(page: Page, values: Counter) -> Counter:
    """Sum ``values`` over each role and its descendants."""
    totals = values.copy()
    for role, role_info in reversed(page.roles.items()):
        if role_info.parent is not None and role in totals:
            totals[role_info.parent] += totals[role]
    return totals


def _get_subtree_roles(page: Page, roots: Iterable[int | None]) -> set[int]:
    """Return the ``roots`` present on this page and all their descendant roles."""
    subtree_roles = page.roles.keys() & roots
    for role, role_info in page.roles.items():
        if role_info.parent in subtree_roles:
            subtree_roles.add(role)
    return subtree_roles
