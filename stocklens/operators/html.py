"""Selector-driven field extraction from captured HTML, evaluated in Arrow batches.

Spark has no lenient HTML reader (``xpath`` rejects ``<br>`` and unclosed cells), so this is
the one operator that runs Python per page. It builds a small element tree and answers a fixed
set of CSS-like selectors: tag, ``.class``
(matched against class tokens), ``#id``, ``[attr]``, ``[attr=value]`` and the descendant
combinator. Like a browser it decodes entities, closes cells, rows and paragraphs that were
left open, and never fails on broken markup. Well-formed markup is read by one regular expression,
the rest of a page from its first unusual piece on by the standard library's slower ``html.parser``.

Every field of a page kind is extracted in one pass, so each page is parsed once. The UDF
returns raw texts; trimming, parsing and all business rules run afterwards as Spark
expressions.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_right
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CELL = frozenset(("td", "th"))
_SECTION = frozenset(("tbody", "thead", "tfoot"))
# A start tag of these closes an open <p>, as in an HTML5 parser.
_CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split())
# Elements that bound the search for an open <p> to close.
_P_SCOPE = frozenset("table td th caption button html object template marquee applet".split())


_P_FIRST = {tag: [(frozenset("p"), _P_SCOPE)] for tag in _CLOSES_P}
# Which open elements a start tag closes, and those that bound the search for them.
_CLOSES = _P_FIRST | {
    **dict.fromkeys(_CELL, [(_CELL, frozenset(("tr", "table")))]),
    "tr": [(frozenset(("tr",)), _SECTION | {"table"})],
    **dict.fromkeys(_SECTION, [(_SECTION, frozenset(("table",)))]),
    "option": [(frozenset(("option",)), frozenset(("select",)))],
    "dt": [(frozenset(("dt", "dd")), frozenset(("dl",)))],
    "dd": [(frozenset(("dt", "dd")), frozenset(("dl",)))],
    "a": [(frozenset(("a",)), _P_SCOPE)],
    "li": [(frozenset(("li",)), frozenset(("ul", "ol"))), *_P_FIRST["li"]],
}
_TABLE_PARTS = _CELL | _SECTION | {"tr", "table"}

# A well-formed tag, and one of its attributes.
_TAG = re.compile(
    r"""<(/?)([a-zA-Z][a-zA-Z0-9]*)"""
    r"""((?:[ \t\n\r\f]+[a-zA-Z][-\w:.]*(?:="[^"]*"|='[^']*'|=[^\s"'<>=/`]+(?=[ \t\n\r\f>])|(?=[ \t\n\r\f/>])))*)"""
    r"""[ \t\n\r\f]*(/?)>""", re.ASCII)
_ATTRIBUTE = re.compile(r"""([a-zA-Z][-\w:.]*)(?:="([^"]*)"|='([^']*)'|=([^\s"'<>=/`]+))?""", re.ASCII)
_IGNORED = re.compile(r"<!--.*?--\s*>|<!doctype[^>]*>", re.DOTALL | re.IGNORECASE)
# A text and what follows it: a tag, a comment, a script or style sheet with its content, a stray "<" or the end of the page.
_ANY_TAG = r"""[^<>"']*+(?:(?:"[^"]*"|'[^']*')[^<>"']*+)*+>"""
_PIECE = re.compile(
    rf"""([^<]*+)(<(?![sS][cCtT]|!){_ANY_TAG}|(?i:<!--.*?--\s*>"""
    rf"""|<(script|style)(?=[\s>])[^<>]*>([^<]*(?:<(?!/?\s*\3|!--)[^<]*)*)</\3>)|<{_ANY_TAG}|<|\Z)""", re.DOTALL)
_PLAIN_TEXT = frozenset("iframe noembed noframes noscript plaintext textarea title xmp".split())


class Page:
    """The elements and texts of a page in document order, and the places of elements by class."""

    __slots__ = ("elements", "texts", "by_class")

    def __init__(self):
        self.elements: list[Element] = []
        self.texts: list[str] = []
        self.by_class: dict[str, list[int]] = {}


class Element:
    """An element. What lies below it is a stretch of its page's elements and one of its texts."""

    __slots__ = ("tag", "attrs", "classes", "parent", "page", "place", "end", "text_start", "text_end")

    def __init__(self, tag: str, attrs: dict, classes: frozenset, parent: "Element | None", page: Page):
        self.tag = tag
        self.attrs = attrs
        self.classes = classes
        self.parent = parent
        self.page = page
        self.place = len(page.elements)
        self.text_start = len(page.texts)
        page.elements.append(self)
        for name in classes:
            page.by_class.setdefault(name, []).append(self.place)

    def close(self) -> None:
        self.end, self.text_end = len(self.page.elements), len(self.page.texts)

    def text(self) -> str:
        """All descendant text in document order, entities decoded."""
        return "".join(self.page.texts[self.text_start : self.text_end])


def _classes(attrs: dict) -> frozenset:
    return frozenset(attrs.get("class", "").split())


@functools.lru_cache(maxsize=4096)
def _plain_tag(markup: str) -> tuple | None:
    """Whether a tag closes an element, its name, attributes and classes; None for unusual markup. Pages repeat most tags."""
    found = _TAG.fullmatch(markup)
    if found is None:
        return (True, "", None, None) if _IGNORED.fullmatch(markup) else None
    closing, tag, attributes, slash = found.groups()
    tag = tag.lower()
    if closing:
        return None if attributes or slash else (True, tag, None, None)
    if tag in ("script", "style") and not slash:
        return None  # its end is missing or unusual
    return False, tag, *_attributes(attributes)


def _attributes(markup: str) -> tuple[dict, frozenset]:
    attrs: dict = {}
    for name, *values in _ATTRIBUTE.findall(markup):
        attrs.setdefault(name.lower(), unescape("".join(values)))
    return attrs, _classes(attrs)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self.root = Element("#document", {}, frozenset(), None, self.page)
        self.stack = [self.root]
        self.tags = ["#document"]  # of the elements in the stack

    def read_plain(self, markup: str) -> int:
        """Read a page up to its first piece of unusual markup, which is left to the standard parser; return that place.

        Well-formed tags, texts and comments mean the same to both, and most pages have nothing else.
        """
        texts, tags = self.page.texts, self.tags
        for piece in _PIECE.finditer(markup):
            text, token, raw, content = piece.groups()
            if text:
                if "&" in text:
                    if not token:
                        return piece.start()
                    text = unescape(text)
                texts.append(text)
            if not token:
                break
            if raw:
                start = _TAG.match(token)
                if start is None or start[4]:
                    return piece.start(2)
                self.open(raw.lower(), *_attributes(start[3]))
                texts.append(content)
                self.handle_endtag(raw.lower())
                continue
            known = _plain_tag(token)
            if known is None:
                return piece.start(2)
            closing, tag, attrs, classes = known
            if not closing:
                if tag in _PLAIN_TEXT and not markup.startswith("</", markup.find("<", piece.end())):
                    return piece.start(2)
                self.open(tag, attrs, classes)
            elif tag == tags[-1]:
                tags.pop()
                self.stack.pop().close()
            elif tag:
                self.handle_endtag(tag)
        return len(markup)

    def close_from(self, i: int) -> None:
        for element in self.stack[i:]:
            element.close()
        del self.stack[i:], self.tags[i:]

    def _close_nearest(self, tags, boundary) -> None:
        for i in range(len(self.tags) - 1, 0, -1):
            tag = self.tags[i]
            if tag in tags:
                self.close_from(i)
                return
            if tag in boundary:
                return

    def open(self, tag: str, attrs: dict, classes: frozenset) -> None:
        for tags, boundary in _CLOSES.get(tag, ()):
            if not tags.isdisjoint(self.tags):
                self._close_nearest(tags, boundary)
        element = Element(tag, attrs, classes, self.stack[-1], self.page)
        if tag in _VOID:
            element.close()
        else:
            self.stack.append(element)
            self.tags.append(tag)

    def handle_starttag(self, tag, attrs):
        attr_map: dict = {}
        for name, value in attrs:
            attr_map.setdefault(name, "" if value is None else value)
        self.open(tag, attr_map, _classes(attr_map))

    def handle_startendtag(self, tag, attrs):
        # A browser ignores the self-closing slash on ordinary elements.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        table_part = tag in _TABLE_PARTS
        for i in range(len(self.tags) - 1, 0, -1):
            current = self.tags[i]
            if current == tag:
                self.close_from(i)
                return
            if current == "table" or not table_part and current in _CELL:
                return  # a stray end tag closes nothing outside its cell or table

    def handle_data(self, data):
        self.page.texts.append(data)


def parse_html(markup: str) -> Element:
    """Build the element tree of a page; never raises on broken markup."""
    builder = _TreeBuilder()
    try:
        at = builder.read_plain(markup)
        if at < len(markup):
            builder.feed(markup[at:])
            builder.close()
    except Exception:  # the tree built so far is what a lenient reader keeps
        pass
    builder.close_from(0)
    return builder.root


_TOKEN = re.compile(
    r"""(?P<tag>[A-Za-z][\w-]*|\*)|\#(?P<id>[\w-]+)|\.(?P<cls>[\w-]+)"""
    r"""|\[\s*(?P<attr>[\w-]+)\s*(?:=\s*(?P<q>['"]?)(?P<val>.*?)(?P=q)\s*)?\]""")


@dataclass(frozen=True)
class Compound:
    tag: str | None
    id: str | None
    classes: frozenset
    attrs: tuple

    def matches(self, el: Element) -> bool:
        if self.tag is not None and el.tag != self.tag:
            return False
        if self.id is not None and el.attrs.get("id") != self.id:
            return False
        if self.classes and not self.classes <= el.classes:
            return False
        for name, value in self.attrs:
            have = el.attrs.get(name)
            if have is None or (value is not None and have != value):
                return False
        return True


def compile_selector(selector: str) -> tuple[Compound, ...]:
    """Compile a descendant-combinator selector such as ``td.a .b[x='y']``."""
    chain = []
    for part in selector.split():
        tag = ident = None
        classes, attrs = set(), []
        pos = 0
        while pos < len(part):
            m = _TOKEN.match(part, pos)
            if not m or m.end() == pos:
                raise ValueError(f"unsupported selector: {selector!r}")
            if m.group("tag"):
                tag = None if m.group("tag") == "*" else m.group("tag").lower()
            elif m.group("id"):
                ident = m.group("id")
            elif m.group("cls"):
                classes.add(m.group("cls"))
            else:
                attrs.append((m.group("attr").lower(), m.group("val")))
            pos = m.end()
        chain.append(Compound(tag, ident, frozenset(classes), tuple(attrs)))
    return tuple(chain)


def _ancestors_match(el: Element, chain: tuple[Compound, ...]) -> bool:
    # Descendant combinators only: matching each compound to the nearest fitting ancestor
    # finds a match whenever one exists.
    k = len(chain) - 2
    node = el.parent
    while k >= 0 and node is not None:
        if chain[k].matches(node):
            k -= 1
        node = node.parent
    return k < 0


def select(scope: Element, chain: tuple[Compound, ...]):
    """Elements below ``scope`` matching the selector, in document order; ``scope`` itself for an empty one."""
    if not chain:
        yield scope
        return
    last, page = chain[-1], scope.page
    if last.classes:
        places = page.by_class.get(next(iter(last.classes)), ())
    else:
        places = range(len(page.elements))
    for i in range(bisect_right(places, scope.place), len(places)):
        if places[i] >= scope.end:
            return
        el = page.elements[places[i]]
        if last.matches(el) and _ancestors_match(el, chain):
            yield el


def select_one(scope: Element, chain: tuple[Compound, ...]) -> Element | None:
    return next(select(scope, chain), None)


@dataclass(frozen=True)
class Field:
    """One output field of an extraction.

    ``how`` is ``text`` (text of the first match, null if none), ``texts`` (texts of all
    matches), ``exists``, ``count``, ``attr`` (attribute ``attr`` of the first match, null if
    there is no match or no such attribute) or ``rows`` (one struct of ``fields`` per match,
    each sub-field evaluated below that match, or on the match itself with an empty selector).
    """

    name: str
    how: str
    selector: str
    attr: str | None = None
    fields: tuple["Field", ...] = field(default_factory=tuple)

    def spark_type(self) -> T.DataType:
        if self.how in ("text", "attr"):
            return T.StringType()
        if self.how == "texts":
            return T.ArrayType(T.StringType())
        if self.how == "exists":
            return T.BooleanType()
        if self.how == "count":
            return T.IntegerType()
        if self.how == "rows":
            return T.ArrayType(fields_schema(self.fields))
        raise ValueError(f"unknown extraction {self.how!r}")


def fields_schema(fields: tuple[Field, ...]) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.spark_type()) for f in fields])


def _compile_fields(fields):
    return [(f, compile_selector(f.selector), _compile_fields(f.fields)) for f in fields]


def _evaluate(scope: Element, compiled) -> dict:
    out = {}
    for f, chain, sub in compiled:
        if f.how == "text":
            el = select_one(scope, chain)
            out[f.name] = None if el is None else el.text()
        elif f.how == "texts":
            out[f.name] = [el.text() for el in select(scope, chain)]
        elif f.how == "exists":
            out[f.name] = select_one(scope, chain) is not None
        elif f.how == "count":
            out[f.name] = sum(1 for _ in select(scope, chain))
        elif f.how == "attr":
            el = select_one(scope, chain)
            out[f.name] = None if el is None else el.attrs.get(f.attr)
        else:
            out[f.name] = [_evaluate(el, sub) for el in select(scope, chain)]
    return out


def _read(markup: str, compiled) -> dict:
    page = parse_html(markup)
    values = _evaluate(page, compiled)
    page.page.elements.clear()  # they refer to each other; this frees them at once
    return values


def extract_values(markup: str | None, fields: tuple[Field, ...]) -> dict:
    """Extract ``fields`` from one page; every field is null for a missing page."""
    if markup is None:
        return {f.name: None for f in fields}
    return _read(markup, _compile_fields(fields))


_EXTRACTORS: dict = {}


def extractor(fields: tuple[Field, ...]):
    """A vectorised UDF ``body -> struct`` that extracts ``fields`` from each page.

    One UDF object is kept per field set, so equal extractions build equal plans and Spark's
    cache can recognise pages that were already parsed in the session.
    """
    if fields not in _EXTRACTORS:
        _EXTRACTORS[fields] = _build_extractor(fields)
    return _EXTRACTORS[fields]


def _build_extractor(fields: tuple[Field, ...]):
    schema = fields_schema(fields)
    names = [f.name for f in fields]
    compiled = _compile_fields(fields)

    def run(bodies: pa.Array) -> pa.Array:
        rows = []
        for markup in bodies.to_pylist():
            if markup is None:
                rows.append(dict.fromkeys(names))
            else:
                rows.append(_read(markup, compiled))
        return pa.array(rows, to_arrow_type(schema))

    return F.arrow_udf(run, schema)


def kind_extractor(field_sets: tuple[tuple[str, tuple[Field, ...]], ...]):
    """A vectorised UDF ``(kind, body) -> struct`` that parses each page by its kind.

    ``field_sets`` pairs each page kind with its fields. The result has one struct field per
    kind; a row fills only its own kind's struct, and a null body or an unknown kind fills
    none. One pass thus serves a table that mixes page kinds, so the bodies are read once.
    """
    if field_sets not in _EXTRACTORS:
        _EXTRACTORS[field_sets] = _build_kind_extractor(field_sets)
    return _EXTRACTORS[field_sets]


def _build_kind_extractor(field_sets):
    schema = T.StructType([T.StructField(kind, fields_schema(fields)) for kind, fields in field_sets])
    kinds = [kind for kind, _ in field_sets]
    compiled = {kind: _compile_fields(fields) for kind, fields in field_sets}

    def run(page_kinds: pa.Array, bodies: pa.Array) -> pa.Array:
        rows = []
        for kind, markup in zip(page_kinds.to_pylist(), bodies.to_pylist()):
            row = dict.fromkeys(kinds)
            if markup is not None and kind in compiled:
                row[kind] = _read(markup, compiled[kind])
            rows.append(row)
        return pa.array(rows, to_arrow_type(schema))

    return F.arrow_udf(run, schema)


def extract_fields(pages, fields: tuple[Field, ...], body_col: str = "body",
                   out_col: str = "fields"):
    """Add a struct column ``out_col`` with ``fields`` extracted from ``body_col``.

    The body column is dropped, so later exchanges carry only what was extracted.
    """
    udf = extractor(fields)
    keep = [c for c in pages.columns if c != body_col]
    return pages.select(*keep, udf(F.col(body_col)).alias(out_col))


def extracted(col_name: str, field_name: str) -> Column:
    return F.col(col_name).getField(field_name)
