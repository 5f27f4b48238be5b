"""Streaming extraction of text, title and links from possibly malformed HTML."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

# Elements that start a new line of text, and the subset that preserves whitespace.
BLOCK_LEVEL_ELEMENTS = frozenset(
    """address article aside blockquote body br caption dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table
    td textarea th title tr ul""".split()
)
PREFORMATTED_ELEMENTS = ("pre", "textarea")

# An unclosed tag matches to the end of the page, so the regex never has to backtrack.
_ATTRIBUTES_PATTERN = r"""((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)"""
_TAG_PATTERN = rf"(/?)([a-zA-Z][^\s/>]*+){_ATTRIBUTES_PATTERN}(>?)"
_MARKUP_RE = re.compile(rf"<(?:(!)(?=--)|[!?][^>]*+>?|{_TAG_PATTERN})", re.ASCII)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Terminators for comments and for elements whose content is not rendered.
_HIDDEN_END_PATTERNS = {"!": re.compile("--!?>")} | {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for name in ("script", "style", "template")
}
_INCOMPLETE_SUFFIX_RE = re.compile(r"(?:&#?\w*+|</?)?\Z")
# Python refuses to parse very long integers. Eight digits already exceed the highest code point.
_LONG_CHARREF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def _unescape(source: str) -> str:
    return (
        html.unescape(_LONG_CHARREF_RE.sub(r"&#\1", source))
        if "&" in source
        else source
    )


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): _unescape("".join(value))
        for name, *value in _ATTRIBUTE_RE.findall(source)
    }


class HtmlPageParser:
    """Incremental HTML parser. Page metadata is complete once `read` has been exhausted.

    `unclosed` is set if the page ended inside a tag, comment or script, so text may be missing.
    """

    def __init__(self) -> None:
        self.title: str | None = None
        self.language: str | None = None
        self.meta: dict[str, str] = {}
        self.links: list[str] = []
        self.unclosed = False
        self._written: list[str] = []
        self._begun = self._in_line = self._in_title = False
        self._gap = ""
        self._depths = dict.fromkeys((*PREFORMATTED_ELEMENTS, "svg"), 0)
        self._hidden_until: re.Pattern | None = None

    def read(self, chunks: Iterable[str]) -> Iterator[str]:
        """Yield the text without scripts, styles or comments, starting each block on a new line."""
        buffer = ""
        for chunk in chunks:
            buffer = (buffer and buffer[self._consume(buffer, last=False) :]) + chunk
            yield "".join(self._written)
            self._written = []
        self._consume(buffer, last=True)
        self.unclosed |= self._hidden_until is not None
        yield "".join(self._written)

    def _consume(self, source: str, last: bool) -> int:
        """Parse the prefix of `source` that later chunks cannot affect, and return its length."""
        pos, limit = 0, len(source) + last
        while True:
            if self._hidden_until:
                end_match = self._hidden_until.search(source, pos)
                if not end_match or end_match.end() == limit:
                    return (
                        end_match.start()
                        if end_match
                        else max(pos, len(source) - len("</template"))
                    )
                self._hidden_until, pos = None, end_match.end()
            markup = _MARKUP_RE.search(source, pos)
            if not markup or markup.end() == limit:
                end = (
                    len(source)
                    if last
                    else (markup or _INCOMPLETE_SUFFIX_RE.search(source, pos)).start()
                )
                self._write(source[pos:end])
                return end
            if markup.start() > pos:
                self._write(source[pos : markup.start()])
            pos = markup.end()
            self._note(*markup.groups(""))

    def _note(
        self,
        comment: str,
        closing_slash: str,
        tag: str,
        raw_attrs: str,
        end_bracket: str,
    ) -> None:
        tag = tag.lower()
        is_opening = not closing_slash and not raw_attrs.endswith("/")
        self.unclosed |= bool(tag and not end_bracket)
        if tag in self._depths:
            self._depths[tag] = max(
                self._depths[tag] + is_opening - bool(closing_slash), 0
            )
        if tag in BLOCK_LEVEL_ELEMENTS:
            is_first_title = (
                tag == "title" and self.title is None and not self._depths["svg"]
            )
            self._in_line, self._in_title = False, is_first_title and is_opening
            self.title = "" if self._in_title else self.title
        elif is_opening and (comment or tag) in _HIDDEN_END_PATTERNS:
            self._hidden_until = _HIDDEN_END_PATTERNS[comment or tag]
        elif not closing_slash and tag in ("a", "html", "meta"):
            attrs = _parse_attributes(raw_attrs)
            if tag == "a" and "href" in attrs:
                self.links.append(attrs["href"])
            elif tag == "html":
                self.language = attrs.get("lang")
            elif tag == "meta" and (key := attrs.get("name") or attrs.get("property")):
                self.meta[key] = attrs.get("content", "")

    def _write(self, source: str) -> None:
        """Append text, deferring trailing whitespace until more text follows in the same block."""
        text = _unescape(source)
        if self._depths["pre"] or self._depths["textarea"]:
            text = (self._gap + text if self._in_line else text.lstrip("\r\n")).replace(
                "\r", ""
            )
            body = text.rstrip("\n")
            self._gap = text[len(body) :]
        elif text:
            is_normalized = text.isprintable() and "  " not in text
            body = text.strip() if is_normalized else " ".join(text.split())
            if body and self._in_line and (self._gap or text[0].isspace()):
                body = f" {body}"
            self._gap = " " if text[-1].isspace() else ""
        else:
            return
        if body:
            self._written += (
                ["\n", body] if self._begun and not self._in_line else [body]
            )
            self._begun = self._in_line = True
            self.title = self.title + body if self._in_title else self.title
