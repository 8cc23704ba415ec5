"""The visible text of HTML pages, laid out as a browser would show it.

Tags become a tree on the fly: end tags that HTML lets authors leave out are
put in. Elements that aren't shown are skipped with all they hold. Blocks stand
on lines of their own, list items get their marks, and table cells line up.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Comments, declarations, tags, a tag that never ends, and text. Quotes only count after an equals sign.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|=(?!\s*[\"'])|[^>=]++)*+)>"
                    r"|(</?[a-zA-Z].*)|<?[^<]+|<", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_UNQUOTED_END = re.compile(r"=\s*[^\s\"']*\Z")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_BRACE = re.compile(r"([^{}]*)([{}]|\Z)")
_INNERMOST = re.compile(r"\(([^()]*)\)")
_LENGTH = re.compile(r"(\d*\.?\d+)\s*(px|r?em|)")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_BLANK = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = set("head title script style template noscript iframe noembed noframes datalist object video audio canvas svg annotation annotation-xml mphantom".split())
#: Elements in which a slash at the end of a tag closes it.
FOREIGN = {"svg", "math"}
#: The screen that pages are shown on: its size in pixels, and what else style sheets ask for.
SCREEN = {"width": 1280, "height": 720}
SCREEN_TRAITS = set("screen all only true color hover any-hover scripting hover:hover any-hover:hover pointer:fine any-pointer:fine orientation:landscape scripting:enabled update:fast display-mode:browser prefers-color-scheme:light prefers-reduced-motion:no-preference prefers-contrast:no-preference".split())
#: Elements that a head can hold: all others end it.
HEAD = set("head title base link meta script style template noscript noframes".split())
#: Blocks with an empty line before and after, and blocks that only start a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure fieldset hr".split())
LINED = set("address article aside body caption center dd details dialog dir div dt figcaption footer form header hgroup html legend li main menu nav optgroup option search section summary tbody td tfoot th thead tr".split())
#: Opening one of the first closes an open one of the second, but not across the third.
IMPLIED_ENDS = [
    ({"li"}, {"li"}, {"ul", "ol", "menu", "table"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl", "table"}),
    ({"option", "optgroup"}, {"option"}, {"select"}),
    ({"td", "th"}, {"td", "th"}, {"tr", "table"}),
    ({"tr"}, {"tr"}, {"table"}),
    ({"thead", "tbody", "tfoot"}, {"thead", "tbody", "tfoot", "caption"}, {"table"}),
    ((SPACED | LINED) - {"html", "body", "option", "optgroup", "caption", "td", "th", "tr", "tbody", "thead", "tfoot"}, {"p"}, {"td", "th", "table", "button", "object"}),
]
_ENDS = {tag: [(closes, bars) for opens, closes, bars in IMPLIED_ENDS if tag in opens] for tag in SPACED | LINED}


def _feature(text: str) -> bool:
    """Whether the screen has a feature such as `min-width: 40em`, `400px <= width` or `hover`."""
    text = text.strip()
    for side, size in SCREEN.items():
        if side in text:
            text = re.sub(rf"(min|max)-(?:device-)?{side}\s*:", lambda m: f"{side} {'>=' if m[1] == 'min' else '<='}", text)
            text = re.sub(rf"(?:device-)?{side}\s*:", f"{side} =", text).replace(f"device-{side}", side)
            parts = [x.strip() for x in re.split(r"([<>]=?|=)", text)]
            lengths = [_LENGTH.fullmatch(x) for x in parts[::2]]
            if any(x != side and not m for x, m in zip(parts[::2], lengths)):
                return False
            values = [size if m is None else float(m[1]) * (16 if "em" in m[2] else 1) for m in lengths]
            return all(a < b and "<" in sign or a > b and ">" in sign or a == b and "=" in sign for a, sign, b in zip(values, parts[1::2], values[1:]))
    return re.sub(r"\s*:\s*", ":", text) in SCREEN_TRAITS


def _holds(condition: str) -> bool:
    """Whether words joined by and, or and not hold for the screen."""
    words = condition.split()
    if words[:1] == ["not"]:
        return not _holds(" ".join(words[1:]))
    return any(all(_holds(w) if w.startswith("not ") else w in SCREEN_TRAITS for w in re.split(r"\s+and\s+", part)) for part in re.split(r"\s+or\s+", " ".join(words).removeprefix("only ")))


def on_screen(media: str) -> bool:
    """Whether a list of media queries holds for the screen; an empty one does."""
    def shown(query: str) -> bool:
        while inner := _INNERMOST.search(query):
            text = inner[1].strip()
            held = _holds(text) if re.search(r"\b(?:true|false)\b", text) else _feature(text)
            query = f"{query[:inner.start()]} {str(held).lower()} {query[inner.end():]}"
        return _holds(query)

    return not media.strip() or any(shown(query) for query in media.lower().split(","))


def hiding_selectors(sheet: str) -> set[str]:
    """The selectors of a style sheet's rules that hide elements on the screen."""
    found, blocks = set(), []
    for text, brace in _BRACE.findall(_COMMENT.sub(" ", sheet)):
        if brace == "{":
            head = text.rsplit(";", 1)[-1].strip()
            media = re.match(r"@media\b(.*)", head, re.I | re.S)
            blocks.append((head, (not blocks or blocks[-1][1]) and (not media or on_screen(media[1]))))
        elif blocks:
            head, applies = blocks.pop()
            if applies and not head.startswith("@") and _UNSEEN.search(text):
                found |= {s.strip() for s in head.split(",")}
    return found


def attributes_of(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(text)}


class _Flow:
    """Text of one block context: collapses blanks and keeps the wider of two margins. A cell's may span columns."""

    def __init__(self, span: int = 1):
        self.span = span
        self.parts, self.margin, self.blank, self.mark = [], 0, False, ""

    def block(self, lines: int) -> None:
        self.margin, self.blank = max(self.margin, lines), False

    def text(self, text: str, indent: str, exact: bool = False) -> None:
        if not exact:
            shown = _BLANK.sub(" ", text)
            if self.margin or not self.parts:
                shown = shown.lstrip(" ")
            elif self.blank or shown[:1] == " ":
                shown = " " + shown.lstrip(" ")
            self.blank = shown[-1:] == " " or self.blank and not shown.strip(" ")
            text = shown.rstrip(" ")
            if not text:
                return
        if self.parts:
            self.parts.append("\n" * self.margin)
        if self.margin or not self.parts:
            self.parts.append(indent[:len(indent) - len(self.mark)] + self.mark)
        self.parts.append(text.replace("\n", "\n" + indent) if exact else text)
        self.margin, self.mark = 0, ""


def _table(rows: list[list[str]]) -> str:
    """Rows of cells with their columns aligned; a cell may have several lines."""
    widths = Counter()
    for row in rows:
        for k, cell in enumerate(row):
            widths[k] = max(widths[k], *map(len, cell.split("\n")))
    out = []
    for row in rows:
        cells = [cell.split("\n") for cell in row]
        for line in range(max(map(len, cells), default=0)):
            out.append("  ".join((c[line] if line < len(c) else "").ljust(widths[k]) for k, c in enumerate(cells)).rstrip())
    return "\n".join(out)


class _Page:
    """Open elements, and the flows they write to."""

    def __init__(self):
        self.open, self.count, self.unseen = [], Counter(), set()
        self.flows, self.tables, self.lists, self.hidden = [_Flow()], [], [], 0

    def end_head(self) -> None:
        """Close a head whose end tag was left out, as content that can't be in it begins."""
        while self.open and self.open[-1][0] == "head":
            self.close(len(self.open) - 1)

    def start(self, tag: str, attributes: str) -> None:
        if tag not in HEAD:
            self.end_head()
        for closes, bars in _ENDS.get(tag, ()):
            if any(self.count[c] for c in closes):
                for at in range(len(self.open) - 1, -1, -1):
                    if self.open[at][0] in closes:
                        self.close(at)
                        break
                    if self.open[at][0] in bars:
                        break
        hides = tag in HIDDEN or bool(attributes.strip()) and self.unseen_by(tag, attributes) or bool(self.unseen) and tag in self.unseen
        if tag in VOID:
            if not self.hidden and not hides and tag in ("br", "hr"):
                flow = self.flows[-1]
                flow.margin, flow.blank = (flow.margin + 1 if tag == "br" else 2) if flow.parts else 0, False
            return
        if attributes.endswith("/") and (tag in FOREIGN or any(self.count[f] for f in FOREIGN)) and not _UNQUOTED_END.search(attributes):
            return
        self.open.append((tag, hides))
        self.count[tag] += 1
        self.hidden += hides
        if self.hidden:
            return
        flow = self.flows[-1]
        if tag in SPACED or tag in LINED:
            nested = tag in ("ul", "ol") and self.lists
            flow.block(2 if tag in SPACED and not nested else 1)
        if tag in ("ul", "ol", "menu"):
            self.lists.append([tag, 0])
        elif tag == "li":
            if not self.lists:
                self.lists.append(["loose", 0])  # ends with the item
            self.lists[-1][1] += 1
            flow.mark = f"{self.lists[-1][1]}. " if self.lists[-1][0] == "ol" else "- "
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            span = attributes_of(attributes).get("colspan", "")
            self.flows.append(_Flow(min(int(span), 1000) if re.fullmatch("[1-9][0-9]{0,5}", span) else 1))

    def unseen_by(self, tag: str, attributes: str) -> bool:
        found = attributes_of(attributes)
        names = {f".{c}" for c in found.get("class", "").split()} | {"#" + found.get("id", "")}
        return "hidden" in found or bool(_UNSEEN.search(found.get("style", ""))) or bool(self.unseen & (names | {tag + n for n in names}))

    def end(self, tag: str) -> None:
        if self.count[tag]:
            at = len(self.open) - 1
            while self.open[at][0] != tag:
                if self.open[at][0] in ("td", "th") and tag not in ("tr", "table", "tbody", "thead", "tfoot"):
                    return
                at -= 1
            self.close(at)

    def close(self, at: int) -> None:
        """Close the open elements from this one on, innermost first."""
        while len(self.open) > at:
            tag, hides = self.open.pop()
            self.count[tag] -= 1
            shown, self.hidden = not self.hidden, self.hidden - hides
            if not shown:
                continue
            if tag in ("td", "th") and self.tables and len(self.flows) > 1:
                cell = self.flows.pop()
                self.tables[-1][-1] += ["".join(cell.parts), *[""] * (cell.span - 1)]
            elif tag == "table" and self.tables:
                rows = _table(self.tables.pop())
                if rows.strip():
                    self.flows[-1].text(rows, self.indent(), exact=True)
            if self.lists and (tag in ("ul", "ol", "menu") or tag == "li" and self.lists[-1][0] == "loose"):
                self.lists.pop()
            if tag in SPACED or tag in LINED:
                self.flows[-1].block(2 if tag in SPACED and not (tag in ("ul", "ol") and self.lists) else 1)

    def indent(self) -> str:
        return "".join(" " * (len(str(n)) + 2 if kind == "ol" else 2) for kind, n in self.lists if n)


def render_page(source: str) -> str:
    """The text that a reader of the page sees."""
    page, at = _Page(), 0
    while at < len(source):
        token = _TOKEN.match(source, at)
        at = token.end()
        if token[4]:
            break
        if token[2]:
            tag = token[2].lower()
            if token[1]:
                page.end(tag)
                continue
            page.start(tag, token[3])
            if tag in RAW:
                stop = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(source, at)
                raw, at = source[at:stop.start() if stop else len(source)], stop.start() if stop else len(source)
                if tag == "style":
                    if on_screen(attributes_of(token[3]).get("media", "")):
                        page.unseen |= hiding_selectors(raw)
                elif not page.hidden:
                    page.flows[-1].text(html.unescape(raw), page.indent())
            continue
        if token[0].startswith(("<!", "<?")):
            continue
        if token[0].strip(" \t\n\r\f"):
            page.end_head()
        if not page.hidden:
            text = html.unescape(token[0])
            exact = page.count["pre"] > 0
            if not exact or text.strip("\n"):
                page.flows[-1].text(text.strip("\n") if exact and page.flows[-1].margin else text, page.indent(), exact)
    page.close(0)
    return "".join(page.flows[0].parts)


def extract_text(pages: DataFrame) -> DataFrame:
    """`pages` with the visible text of `html` as `text`, in place of any such column.

    A null page has null text. Tags closed in the wrong order never fail; what
    follows is read as a browser would. A tag that never ends is the end of the page.
    """
    pages = pages.drop("text")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if h is None else render_page(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.schema)
    return pages.mapInArrow(render, fields + "text string")
