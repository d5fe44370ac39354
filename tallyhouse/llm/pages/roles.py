"""Role bitmasks derived from an element's tag and attribute tokens. Roles are model features, not hard rules."""

from __future__ import annotations

import re

TAG_ROLES = {
    "paragraph": "p",
    "h1": "h1",
    "h2": "h2",
    "minor_heading": "h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "display": "blockquote pre figure figcaption caption",
    "article_tag": "article main",
    "menu_tag": "nav menu",
    "header_tag": "header",
    "footer_tag": "footer",
    "aside_tag": "aside dialog",
    "form_tag": "form fieldset",
}

# Tokens that sites commonly use in class, id, role and similar attributes.
TOKEN_ROLES = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager pagination skip tabs toolbar",
    "header": "brand branding hd hdr head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer ft ftr legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget widgets",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsbygoogle adv advert advertisement adverts banner promo promotion sponsor sponsored",
    "form": "form login newsletter search signin signup subscribe",
    "comment": "cmt comment commentlist comments discussion disqus feedback replies reply respond responses thread",
    "social": "follow share sharing social tags",
}

ROLES = {
    name: 1 << position for position, name in enumerate((*TAG_ROLES, *TOKEN_ROLES))
}

_ROLE_BY_TAG = {
    tag: ROLES[role] for role, tags in TAG_ROLES.items() for tag in tags.split()
}
_ROLE_BY_TOKEN = {
    token: ROLES[role]
    for role, tokens in TOKEN_ROLES.items()
    for token in tokens.split()
}
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as "has-sidebar" or "tag-social" describe an element's context or topic, not its own role.
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")


def bits(*roles: str) -> int:
    """Return the bitmask for the given roles."""
    return sum(ROLES[role] for role in roles)


def get_role_mask(tag: str, attribute_values: str) -> int:
    """Return the role bitmask for an element with the given tag and attribute values."""
    mask = _ROLE_BY_TAG.get(tag, 0)
    for token in _TOKEN.findall(_MODIFIER.sub("", attribute_values)):
        mask |= _ROLE_BY_TOKEN.get(token.lower(), 0)
    return mask


HEADING = bits("h1", "h2", "minor_heading")
HEADER = bits("header_tag", "header")
BOILERPLATE = bits(
    *("menu_tag", "footer_tag", "aside_tag", "form_tag"),
    *("menu", "footer", "sidebar", "notice", "advert", "form", "comment", "social"),
)
