"""Parse an HTML page into text blocks and the hashed subtrees that contain them. Tolerates malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from hashlib import blake2b

# Tags grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_EMPTY_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Maps a start tag to the open elements it implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "li": {"li"},
    "tr": {"td", "th", "tr"},
}

# Class, id and role tokens that indicate ads, user comments and other boilerplate around the main content.
_ADVERT_NAMES = frozenset(
    "ad ads advert advertisement adverts sponsor sponsored".split()
)
_COMMENT_NAMES = frozenset("comment comments replies".split())
_BOILERPLATE_NAMES = frozenset(
    "banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related share sharing sidebar social subscribe".split()
).union(_ADVERT_NAMES, _COMMENT_NAMES)
# Tokens that only describe position or layout, as in `share-buttons`, and do not weaken the boilerplate signal.
_LAYOUT_NAMES = frozenset(
    "area article articles bar block bottom box button buttons container content entry icons inner item items left "
    "links list main page panel post posts primary right secondary section signup site slot stories top widget wrap "
    "wrapper".split()
)
# Tokens indicating that a name describes an element's contents or topic, as in `has-comments`, rather than its role.
_QUALIFIERS = frozenset("category closed has no open tag topic with without".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_END_TAGS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}


class BoilerplateSignal(IntEnum):
    """How strongly an element's own markup indicates that it is boilerplate."""

    NONE = 0
    # One token of a compound name matches, as in `has-sidebar` or `related-work`.
    HINT = 1
    # Inconclusive, because some sites wrap the entire page in a form.
    FORM = 2
    PLAIN_NAME = 3
    CERTAIN = 4


@dataclass(slots=True)
class Subtree:
    """A block element spanning the text blocks in `[first, end)`. `digest` hashes its host, tags and text."""

    tag: str
    first: int
    end: int = 0
    digest: int = 0
    marking: BoilerplateSignal = BoilerplateSignal.NONE
    is_header: bool = False


@dataclass
class Outline:
    """A page's text blocks in document order, their link character counts, and its subtrees in pre-order."""

    blocks: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    subtrees: list[Subtree] = field(default_factory=list)


def parse_outline(page: str, host: str = "") -> Outline:
    builder, position = _OutlineBuilder(host), 0
    while markup := _MARKUP.search(page, position):
        builder.text(page[position : markup.start()])
        (is_end_tag, tag, raw_attributes), position = markup.groups(), markup.end()
        if tag is None:
            continue
        if is_end_tag:
            builder.end(tag.lower())
        elif (tag := tag.lower()) not in _RAW_TEXT_TAGS:
            builder.start(tag, raw_attributes)
        elif not raw_attributes.endswith("/"):
            position = _END_TAGS[tag].search(page, position).end()
    builder.text(page[position:])
    return builder.finish()


def compute_digest(*parts: str) -> int:
    return int.from_bytes(
        blake2b("\0".join(parts).encode(), digest_size=8).digest(),
        "little",
        signed=True,
    )


@dataclass(slots=True)
class _OpenElement:
    """Parser state for an open block element, including its digest inputs and open inline elements."""

    tag: str
    subtree: Subtree
    is_hidden: bool
    parts: list[str] = field(default_factory=list)
    inline: Counter = field(default_factory=Counter)
    hidden_by: tuple[str, int] | None = None


class _OutlineBuilder:
    """Builds an outline, applying implied end tags as browsers do. Runs in linear time even on deep or invalid nesting."""

    def __init__(self, host: str):
        self._host, self._outline = host, Outline()
        self._open = [_OpenElement("", Subtree("", 0), False)]
        self._open_tags: Counter = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def text(self, raw_text: str) -> None:
        current = self._open[-1]
        if raw_text and not (current.is_hidden or current.hidden_by):
            self._pieces.append(_decode_entities(raw_text))
            self._link_chars += len(raw_text.strip()) if current.inline["a"] else 0

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self.text(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, *_parse_attributes(raw_attributes))
        elif (
            tag not in _EMPTY_TAGS
            and not raw_attributes.endswith(('"/', "'/", " /"))
            and raw_attributes != "/"
        ):
            current, (names, is_hidden) = self._open[-1], _parse_attributes(
                raw_attributes
            )
            current.inline[tag] += 1
            if not current.hidden_by and (
                is_hidden
                or tag in _NON_TEXT_TAGS
                or any(name & _ADVERT_NAMES for name in names)
            ):
                current.hidden_by = tag, current.inline[tag]

    def end(self, tag: str) -> None:
        current = self._open[-1]
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()
        elif current.inline[tag]:
            if current.hidden_by == (tag, current.inline[tag]):
                current.hidden_by = None
            current.inline[tag] -= 1

    def finish(self) -> Outline:
        while len(self._open) > 1:
            self._close()
        self._end_block()
        self._outline.subtrees = [
            subtree for subtree in self._outline.subtrees if subtree.end > subtree.first
        ]
        return self._outline

    def _start_block(self, tag: str, names: list[set[str]], is_hidden: bool) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        self._end_block()
        role = (
            "main"
            if {"role=main"} in names
            else "article" if {"role=article"} in names else tag
        )
        subtree = Subtree(role, len(self._outline.blocks))
        parent = self._open[-1]
        # Heading ids usually derive from the heading text and article classes from topics, so neither is reliable.
        has_reliable_names = tag not in HEADING_TAGS and role not in ("main", "article")
        if names:
            relevant_names = (
                name
                for name in names
                if has_reliable_names or (role == "article" and "comment" in name)
            )
            subtree.marking = max(
                (_classify_element(tag, name) for name in relevant_names),
                default=BoilerplateSignal.NONE,
            )
        if tag in _BOILERPLATE_TAGS or tag == "form":
            subtree.marking = max(
                subtree.marking,
                BoilerplateSignal.FORM if tag == "form" else BoilerplateSignal.CERTAIN,
            )
        subtree.is_header = tag == "header" or (
            has_reliable_names and any("header" in name for name in names)
        )
        self._outline.subtrees.append(subtree)
        self._open.append(
            _OpenElement(
                tag, subtree, is_hidden or parent.is_hidden or bool(parent.hidden_by)
            )
        )
        self._open[-1].inline["a"] = parent.inline["a"]
        self._open_tags[tag] += 1

    def _close(self) -> str:
        self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.subtree.end = len(self._outline.blocks)
        if element.parts:
            element.subtree.digest = compute_digest(
                self._host, element.tag, *element.parts
            )
            self._open[-1].parts.append(f"<{element.subtree.digest}>")
        return element.tag

    def _end_block(self) -> None:
        if self._pieces and (block := " ".join("".join(self._pieces).split())):
            self._outline.blocks.append(block)
            self._outline.link_chars.append(min(self._link_chars, len(block)))
            self._open[-1].parts.append(block)
        self._pieces, self._link_chars = [], 0


def _decode_entities(raw_text: str) -> str:
    try:
        return html.unescape(raw_text)
    except ValueError:
        # Python rejects integer strings with thousands of digits. Such references are not valid code points anyway.
        return html.unescape(
            re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", raw_text)
        )


def _classify_element(tag: str, name_tokens: set[str]) -> BoilerplateSignal:
    if name_tokens.isdisjoint(_BOILERPLATE_NAMES):
        return BoilerplateSignal.NONE
    is_unambiguous = not name_tokens - _BOILERPLATE_NAMES - _LAYOUT_NAMES
    # Section ids, like heading ids, usually derive from the title.
    if not is_unambiguous and (
        name_tokens & _QUALIFIERS or (tag == "section" and len(name_tokens) > 2)
    ):
        return BoilerplateSignal.HINT
    if name_tokens & _COMMENT_NAMES:
        return BoilerplateSignal.CERTAIN
    return (
        BoilerplateSignal.PLAIN_NAME
        if is_unambiguous or name_tokens & _ADVERT_NAMES
        else BoilerplateSignal.HINT
    )


def _parse_attributes(raw_attributes: str) -> tuple[list[set[str]], bool]:
    """Return a token set for each class, id and role name, and whether the element is hidden."""
    if not raw_attributes:
        return [], False
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    raw_names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    names = [{*map(str.lower, _NAME_WORD.findall(name))} for name in raw_names]
    if role := attributes.get("role", "").lower():
        names += [{role}, {f"role={role}"}]
    return names, "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", "").lower())
    )
