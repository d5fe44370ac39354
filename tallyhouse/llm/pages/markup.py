"""Linear-time HTML tokenizer. The standard library's parser raises or hangs on some real-world pages."""

from __future__ import annotations

import re
from html import unescape
from typing import Protocol

_MARKUP = re.compile(
    r"""
      <(/?)([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) >?   # a tag
    | <!-- (?: -?> | .*?(?:--!?>|\Z) )                                            # a comment
    | <[!?/] [^>]*+ >?                                                            # a declaration or the like
    """,
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# End-tag patterns for raw text elements, whose contents are not parsed as markup.
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Python rejects integer strings with thousands of digits. Truncating to eight is safe, as valid code points have fewer.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")


class Listener(Protocol):
    """Receives parser events in document order. Tag and attribute names are lowercased."""

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        """Handle a start tag."""

    def end(self, tag: str) -> None:
        """Handle an end tag, which may have no matching start tag."""

    def text(self, data: str) -> None:
        """Handle text, with character references already decoded."""


def parse_markup(html: str, listener: Listener) -> None:
    """Emit tag and text events to `listener`, skipping comments and raw text content such as scripts and styles."""
    html, position = _LONG_CHAR_REFERENCE.sub(r"&#\1", html), 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            listener.text(unescape(html[position : match.start()]))
        (closing, name, attributes), position = match.groups(), match.end()
        if closing:
            listener.end(name.lower())
        elif name:
            tag = name.lower()
            listener.start(
                tag,
                {
                    key.lower(): "".join(values)
                    for key, *values in _ATTRIBUTE.findall(attributes)
                },
            )
            if attributes == "/" or attributes.endswith((" /", '"/', "'/")):
                listener.end(tag)
            elif tag in _RAW_TEXT_END:
                position = _RAW_TEXT_END[tag].search(html, position).start()
    if position < len(html):
        listener.text(unescape(html[position:]))
