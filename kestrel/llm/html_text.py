"""Renders web pages as text the way a browser lays them out.

A tree builder closes tags that HTML lets authors leave out.  Elements that are not displayed are
skipped: by their kind, by attributes, by inline style, or by a rule of the page's style sheets for a
tag, class or id that holds on a desktop screen.  The rest is written with blank lines between blocks, marks before list items and
table cells aligned in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
_UNQUOTED_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)>|<[!?/][^>]*>", re.S)
_NUMBER = {tag: re.compile(rf"""(?<![\w-]){name}\s*=\s*["']?\s*(-?[0-9]{{1,9}})""", re.I) for tag, name in (("td", "colspan"), ("th", "colspan"), ("ol", "start"))}
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_SHOWN = re.compile(r"(?<![\w-])(display|(?:content-)?visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?", re.I)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.S)
_QUERY = re.compile(r"\s*(?:(not)\b|only\b)?\s*([a-z-]+)?(.*)", re.S)
_LENGTH = re.compile(r"([0-9.]+)(px|r?em)?")
_SIMPLE = re.compile(r"[.#]?[a-zA-Z][\w-]*")
_SPACE = re.compile(r"[ \t\n\r\f\xa0]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template noscript title iframe noembed noframes datalist audio video canvas svg object".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary table ul""".split())
APART = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())  # with a blank line around
#: A start tag closes open elements of these kinds, up to the nearest element that bounds the search.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "tbody": ("thead", "tbody", "tr", "td", "th"),
          "tfoot": ("thead", "tbody", "tr", "td", "th"), "thead": ("caption",), "body": ("head",)}
BOUNDS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "option": ("select", "datalist")}
#: Pages are laid out for this screen.
SCREEN = {"width": 1280.0, "height": 800.0, "device-width": 1280.0, "device-height": 800.0}
SCREEN_HAS = frozenset("""color hover pointer any-hover any-pointer width height hover:hover any-hover:hover pointer:fine any-pointer:fine
orientation:landscape prefers-color-scheme:light prefers-reduced-motion:no-preference scripting:enabled""".split())
INLINE = 3  # rank of an element's own style; those of ids, classes and tags are lower
DEEPEST = 512  # elements nest no deeper, as in browsers; what is in them goes to the last that does
PADDED = 60  # longer cells neither get nor cause padding
MOST_COLUMNS = 1000  # that a cell can span, as in browsers
CLOSES_P = (BLOCKS - {"option", "html", "body", "legend"})


class Element:
    """``hidden``: whether its text is unseen, None if that is as around it; an element inside may still show.
    ``number``: the columns that a cell spans, or where a list begins to count.
    """

    __slots__ = ("children", "hidden", "number", "tag", "visible")

    def __init__(self, tag: str, visible: bool = True, hidden: bool | None = None, number: int = 1):
        self.tag, self.visible, self.hidden, self.number, self.children = tag, visible, hidden, number, []


def _size(text: str) -> float:
    if text in SCREEN:
        return SCREEN[text]
    length = _LENGTH.fullmatch(text)
    return float(length[1]) * (16 if length[2] in ("em", "rem") else 1) if length and length[1].count(".") < 2 and length[1] != "." else float("nan")


def _has(feature: str) -> bool:
    """Whether the screen has a feature such as ``max-width:600px`` or ``width<=600px``."""
    feature = "".join(feature.split())
    name, _, value = feature.partition(":")
    if name[:4] in ("min-", "max-") and name[4:] in SCREEN:
        return SCREEN[name[4:]] >= _size(value) if name[:4] == "min-" else SCREEN[name[4:]] <= _size(value)
    parts = re.split("([<>]=?|=)", feature)
    if len(parts) > 1:
        sizes = [_size(p) for p in parts[::2]]
        return all({"<": a < b, "<=": a <= b, ">": a > b, ">=": a >= b, "=": a == b}[sign] for a, sign, b in zip(sizes, parts[1::2], sizes[1:], strict=False))
    return feature in SCREEN_HAS


def on_screen(media: str) -> bool:
    """Whether a list of media queries holds on the screen; an empty one does."""
    def holds(query: str) -> bool:
        negated, kind, rest = _QUERY.match(query).groups()
        features = [_has(f) for f in re.findall(r"\(([^()]*)\)", rest)]
        found = kind in (None, "all", "screen") and (not features or (any if re.search(r"\)\s*or\b", rest) else all)(features))
        return found != bool(negated)

    return not media.strip() or any(map(holds, media.lower().split(",")))


def _holds(block: str) -> bool:
    """Whether the rules in a block such as ``@media print`` hold."""
    name, _, condition = block.replace("(", " (", 1).partition(" ")
    return {"@media": on_screen(condition), "@supports": not condition.strip().startswith("not"), "@layer": True}.get(name.lower(), False)


def _declared(declarations: str, rank: int, place: int) -> Iterator[tuple[str, tuple[bool, int, int, bool | None]]]:
    """Properties that show or hide, each with its precedence and, last, whether it hides (None: as around it)."""
    for m in _SHOWN.finditer(declarations):
        value = m[2].lower()
        hides = None if value in ("inherit", "unset", "revert") else value in ("none", "hidden", "collapse")
        yield m[1].lower(), (bool(m[3]), rank, place + m.start(), hides)


def read_styles(css: str, styles: dict[str, dict[str, tuple]], place: int = 0) -> None:
    """Add to ``styles`` what the sheet at this place of the page says about single tags, classes and ids."""
    pieces = re.split("([{}])", _COMMENT.sub(" ", css))
    blocks: list[str] = []
    for text, brace in zip(pieces[::2], pieces[1::2], strict=False):
        place += len(text) + 1
        if brace == "{":
            blocks.append(" ".join(text.rpartition(";")[2].split()))
        elif blocks:
            names = blocks.pop()
            if names.startswith("@") or not _SHOWN.search(text) or not all(map(_holds, blocks)):
                continue
            for name in map(str.strip, names.split(",")):
                if _SIMPLE.fullmatch(name):
                    own = styles.setdefault(name, {})
                    for key, value in _declared(text, {"#": 2, ".": 1}.get(name[0], 0), place):
                        own[key] = max(own.get(key, value), value)


def _visible(tag: str, attributes: str, styles: dict[str, dict[str, tuple]]) -> tuple[bool, bool | None]:
    """Whether an element is displayed, and whether its text is hidden (None: as around it)."""
    if tag in UNSEEN:
        return False, None
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes and not attributes.isspace() else {}
    if "hidden" in values:
        return False, None
    names = [tag, "#" + values.get("id", ""), *("." + c for c in values.get("class", "").split())] if styles else []
    said = [item for n in names if n in styles for item in styles[n].items()]
    if "style" in values:
        said += _declared(values["style"], INLINE, 0)
    last: dict[str, tuple] = {}
    for key, value in said:
        last[key] = max(last.get(key, value), value)
    hidden = last.pop("visibility", (None,))[-1]
    return not any(value[-1] for value in last.values()), hidden


def _tags(html: str):
    """A function that finds the next tag or comment from a place on, in one pass over the page whatever it holds."""
    end = html.rfind(">") + 1  # no tag begins after it
    pattern = _TAG

    def find(at: int) -> re.Match | None:
        nonlocal pattern
        while (at := html.find("<", at, end)) >= 0:
            if match := pattern.match(html, at, end):
                return match
            if html[at + 1:at + 3].strip("/")[:1].isalpha() and pattern is _TAG:
                pattern = _UNQUOTED_TAG  # a quote stays open to the end: from here on, quotes don't count
            else:
                at += 1
        return None

    return find


def build_tree(html: str) -> Element:
    """The page's elements; missing end tags are implied, unmatched ones ignored."""
    root, find = Element("#root"), _tags(html)
    open_elements, styles, at = [root], {}, 0
    places: dict[str, list[int]] = {}  # of the open elements, by tag

    def nearest(tags: Iterable[str]) -> int:
        return max((places[t][-1] for t in tags if places.get(t)), default=0)

    def cut(place: int) -> None:
        for element in open_elements[place:]:
            places[element.tag].pop()
        del open_elements[place:]

    def close(tags: tuple[str, ...], bounds: tuple[str, ...]) -> None:
        while (place := nearest(tags)) > nearest(bounds):
            cut(place)
            if len(tags) == 1:
                return

    while match := find(at):
        if match.start() > at:
            open_elements[-1].children.append(unescape(html[at:match.start()]))
        at = match.end()
        if not match[2]:
            if match[0].startswith("<!--") and not match[0].endswith("-->"):
                at = len(html)
            continue
        tag = match[2].lower()
        if match[1]:
            within = () if tag in ("table", "tr", "tbody", "thead", "tfoot", "body", "html") else ("table", "td", "th")
            if (place := nearest([tag])) and place >= nearest(within):
                cut(place)
            continue
        if tag in CLOSES_P:
            close(("p",), ("td", "th", "table", "button", "object", "li"))
        if tag in CLOSES:
            close(CLOSES[tag], BOUNDS.get(tag, ("table",)))
        number = _NUMBER[tag].search(match[3]) if tag in _NUMBER else None
        element = Element(tag, *_visible(tag, match[3], styles), int(number[1]) if number else 1)
        open_elements[-1].children.append(element)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(html, at)
            content = html[at:end.start() if end else len(html)]
            at = end.end() if end else len(html)
            if tag == "style":
                media = next((m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(match[3]) if m[1].lower() == "media"), "")
                if on_screen(media):
                    read_styles(content, styles, match.end())
            elif element.visible:
                element.children.append(unescape(content))
        elif tag not in VOID and (len(open_elements) < DEEPEST or not element.visible or element.hidden):
            places.setdefault(tag, []).append(len(open_elements))
            open_elements.append(element)
    open_elements[-1].children.append(unescape(html[at:].partition("<!--")[0]))
    return root


class Flow:
    """Text of one block, list item or cell, with pending breaks merged as margins are."""

    def __init__(self):
        self.parts, self.gap, self.spaced = [], 0, True

    def words(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if text.startswith(" ") and (self.spaced or self.gap):
            text = text[1:]
        if text:
            self.put(text)
            self.spaced = text.endswith(" ")

    def put(self, text: str) -> None:
        if self.gap and self.parts:
            self.parts.append("\n" * self.gap)
        self.gap = 0
        self.parts.append(text)

    def end(self, lines: int) -> None:
        self.gap = max(self.gap, lines)
        self.spaced = True

    def text(self) -> str:
        return "\n".join(line.rstrip() for line in "".join(self.parts).split("\n")).strip("\n")


def aligned(rows: list[list[tuple[str, int]]]) -> str:
    """Rows of cells (text and columns spanned) as lines whose columns start at the same place.

    A cell's own lines are joined.  What stands right of a cell longer than PADDED is moved by it.
    """
    widths: dict[int, int] = {}
    placed = []
    for row in rows:
        column, line = 0, []
        for cell, span in row:
            cell = " ".join(cell.split("\n"))
            if span == 1 and len(cell) <= PADDED:
                widths[column] = max(widths.get(column, 0), len(cell))
            line.append((cell, column, column + span))
            column += span
        placed.append(line)

    def width(first: int, last: int) -> int:
        inside = [widths[c] for c in range(first, last) if c in widths]
        return min(sum(inside) + 2 * (len(inside) - 1), PADDED * 2) if inside else 0

    return "\n".join("  ".join(cell.ljust(width(first, last)) for cell, first, last in line).rstrip() for line in placed)


def render(root: Element) -> str:
    """All visible text below an element."""
    flows, tables, lists = [Flow()], [], []
    stack: list[tuple[Element | str, bool]] = [(root, False)]
    pre, hidden = 0, [False]
    while stack:
        node, leaving = stack.pop()
        flow = flows[-1]
        if isinstance(node, str):
            if hidden[-1]:
                continue
            if pre and node.strip("\n"):
                flow.put(node)
                flow.spaced = node[-1].isspace()
            elif not pre:
                flow.words(node)
            continue
        tag = node.tag
        nested = len(lists) > leaving and tag in ("ul", "ol")
        lines = 2 if tag in APART and not nested else 1
        if not leaving:
            if not node.visible:
                continue
            if tag == "br":
                if not hidden[-1]:
                    flow.put("\n") if flow.parts and not flow.gap else None
                    flow.spaced = True
                continue
            if tag in BLOCKS:
                flow.end(lines)
            hidden.append(hidden[-1] if node.hidden is None else node.hidden)
            stack.append((node, True))
            stack.extend((child, False) for child in reversed(node.children))
            pre += tag == "pre"
            if tag in ("ul", "ol", "menu"):
                lists.append(node.number - 1 if tag == "ol" else None)
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            if tag in ("li", "td", "th"):
                flows.append(Flow())
            continue
        hidden.pop()
        pre -= tag == "pre"
        if tag in ("ul", "ol", "menu"):
            lists.pop()
        elif tag == "li":
            text = flows.pop().text()
            if lists and lists[-1] is not None:
                lists[-1] += 1
            mark = "- " if not lists or lists[-1] is None else f"{lists[-1]}. "
            if text:
                flows[-1].put(mark + text.replace("\n", "\n" + " " * len(mark)))
        elif tag in ("td", "th"):
            text = flows.pop().text()
            if not tables:
                flows[-1].words(text + " ")
            else:
                if not tables[-1]:
                    tables[-1].append([])
                tables[-1][-1].append((text, min(max(node.number, 1), MOST_COLUMNS)))
        elif tag == "table":
            if text := aligned([row for row in tables.pop() if any(text for text, _ in row)]):
                flows[-1].end(1)
                flows[-1].put(text)
        if tag in BLOCKS:
            flows[-1].end(lines)
    return flows[0].text()


def page_text(html: str | None) -> str:
    return render(build_tree(html)) if html else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id and the visible text of every page.

    A null or empty page gives an empty text, and broken markup is read as a browser would: what is not a
    tag is text.  Repeated rows give repeated results; an empty table gives none.
    """
    schema = pa.schema([("page_id", pa.int64()), ("text", pa.string())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                yield pa.record_batch([part["page_id"], pa.array([page_text(h.as_py()) for h in part["html"]], pa.string())], schema=schema)

    rows = pages.select(F.col("page_id").cast("bigint"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id bigint, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
