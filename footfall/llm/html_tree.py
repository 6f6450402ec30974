"""A lenient HTML tree builder that infers omitted tags.

It implements the parsing rules of the HTML standard that affect text placement, in linear time and
without recursion, regardless of nesting depth.
"""

import re
from collections import defaultdict
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, as defined by the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS) | _tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li listing main nav p pre search section summary "
    "table xmp"
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption colgroup tr")
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_SCOPE_TAGS = _tag_set("applet button caption marquee object table td template th")

# Maps a start tag to the open elements it implicitly closes and the tags that bound its scope.
_IMPLIED_END_TAGS = {
    "li": (["li"], LIST_TAGS | _SCOPE_TAGS),
    "a": (["a"], BLOCK_TAGS | _SCOPE_TAGS),
    "option": (["option"], ["select", "datalist"]),
    "optgroup": (["option", "optgroup"], ["select"]),
    "tr": ([*CELL_TAGS, "tr", "caption", "colgroup"], ["table", "template"]),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], {"dl"} | _SCOPE_TAGS)),
    **dict.fromkeys(["rp", "rt"], (["rp", "rt"], ["ruby"])),
    **dict.fromkeys(
        CELL_TAGS, ([*CELL_TAGS, "caption", "colgroup"], ["table", "template"])
    ),
    **dict.fromkeys(ROW_GROUP_TAGS, (_TABLE_PART_TAGS, ["table", "template"])),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | !-- (?: -?> | .*?(?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Element:
    """An HTML element with its tag, attributes and children (elements or text strings)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.children: list[Element | str] = []
        matches = reversed(_ATTRIBUTE_PATTERN.findall(attributes)) if attributes else ()
        self.attributes = {name.lower(): "".join(value) for name, *value in matches}


class Document:
    """A parsed page: its element tree (``root``), ``title`` and stylesheet text (``styles``)."""

    def __init__(self, html: str):
        self.root = Element("html")
        self.title: str | None = None
        self.styles: list[str] = []
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._read(html.replace("\r\n", "\n").replace("\0", "").removeprefix("\N{BOM}"))

    def _read(self, html: str) -> None:
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            self._text(html[position : match.start()])
            position = match.end()
            is_end_tag, tag, attributes = match.groups()
            if not tag:
                continue
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
                continue
            self._start(tag, attributes)
            if tag in _RAW_TEXT_TAGS and self._open[-1].tag == tag:
                end = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                self._raw_text(tag, html[position:end])
                position = end
        self._text(html[position:])

    def _text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(_unescape(text))

    def _raw_text(self, tag: str, text: str) -> None:
        if tag == "style" and self._open[-1].attributes.get("media") != "print":
            self.styles.append(text)
        elif tag == "title" and self.title is None and not self._depths["svg"]:
            self.title = " ".join(_unescape(text).split())
        elif tag == "textarea":
            self._text(text)
        elif tag == "xmp":
            self._open[-1].children.append(text)

    def _start(self, tag: str, attributes: str = "") -> None:
        if tag in ("html", "head", "body") or (
            tag in _TABLE_PART_TAGS and not self._depths["table"]
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            for name in tags_to_close:
                self._close(name, scope_tags)
        if tag in BLOCK_TAGS:
            self._close("p", _SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._close_from(len(self._open) - 1)
        if tag in CELL_TAGS and self._innermost(["tr"]) < self._innermost(["table"]):
            self._start("tr")
        if tag in _TABLE_PART_TAGS:
            self._close_from(
                self._innermost(["table", "template", "tr", *ROW_GROUP_TAGS]) + 1
            )
        element = Element(tag, attributes)
        self._open[-1].children.append(element)
        is_foreign = (
            tag in ("svg", "math") or self._depths["svg"] or self._depths["math"]
        )
        if tag not in _VOID_TAGS and not (is_foreign and attributes.endswith("/")):
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def _end(self, tag: str) -> None:
        if tag == self._open[-1].tag != "html":
            self._close_from(len(self._open) - 1)
        elif tag == "br":
            self._start("br")
        elif tag == "p":
            if not self._close("p", _SCOPE_TAGS):
                self._open[-1].children.append(Element("p"))
        elif tag in HEADING_TAGS:
            self._close(self._open[self._innermost(HEADING_TAGS)].tag, _SCOPE_TAGS)
        elif tag == "template":
            self._close(tag, [])
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close(tag, ["table", "template"])
        else:
            self._close(tag, BLOCK_TAGS | _SCOPE_TAGS if tag == "span" else _SCOPE_TAGS)

    def _innermost(self, tags) -> int:
        """Return the depth of the innermost open element with one of ``tags``, or 0 if none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths[tag])), default=0
        )

    def _close(self, tag: str, scope_tags) -> bool:
        """Close the innermost open ``tag``, unless one of ``scope_tags`` is open inside it."""
        depths = self._depths[tag]
        if not depths or depths[-1] < self._innermost(scope_tags):
            return False
        self._close_from(depths[-1])
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _unescape(text: str) -> str:
    """Decode character references, first truncating overlong numbers that Python would reject."""
    return unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
