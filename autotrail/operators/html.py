"""The one Python step of extraction: a fetched page's HTML into raw card fields.

Each page is parsed once with the standard library's ``html.parser`` inside
``mapInArrow``, so pages travel to Python in Arrow batches and come back as
nested columns. Only the parts a browser tree would give differently from a
plain tag stream are modelled: void elements, raw-text scripts, an ``<a>``
opened inside another ``<a>`` (which closes the first), ``<p>`` closed by a
block element, and whether an element lies inside ``<body>``. Everything
after the raw fields (trimming, numbers, ids, JSON) is done by Spark
expressions.
"""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser

import pyarrow as pa

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Start tags that close an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section "
    "table ul".split())

# Elements that stay in <head> when they come before the body.
HEAD_ONLY = frozenset("base basefont bgsound link meta noframes script style template title "
                      "noscript html head".split())

# Elements that an end tag of something outside them can't close.
SCOPES = frozenset("applet caption html marquee object table td template th".split())
OWN_SCOPES = {"li": frozenset({"ol", "ul"}), "p": frozenset({"button"})}
TABLE_PARTS = frozenset("caption table tbody td tfoot th thead tr".split())

LONE_SURROGATES = re.compile("[\ud800-\udfff]")

CARD_PREFIX = "listing-"
STATE_ID = "__NEXT_DATA__"
_PAGES_PER_STEP = 8


class Node:
    __slots__ = ("tag", "attrs", "children", "in_body")

    def __init__(self, tag: str, attrs: dict[str, str], in_body: bool):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.in_body = in_body

    def text(self) -> str:
        """Concatenated text of every descendant text node, in document order."""
        out: list[str] = []
        stack: list = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                out.append(item)
            else:
                stack.extend(reversed(item.children))
        return "".join(out)

    def descendants(self):
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, False)
        self.stack = [self.root]
        self.in_body = False
        self.order: list[Node] = []

    def _close(self, tag: str) -> bool:
        """Close the nearest open ``tag``, unless an element that bounds its scope comes first."""
        bounds = SCOPES | OWN_SCOPES.get(tag, frozenset())
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return True
            if self.stack[i].tag in bounds and tag not in TABLE_PARTS:
                return False
        return False

    def handle_starttag(self, tag, attrs):
        if tag == "body" or (not self.in_body and tag not in HEAD_ONLY):
            self.in_body = True
        if tag == "a":
            self._close("a")
        elif tag in CLOSES_P:
            self._close("p")
        elif tag == "li":
            self._close("li")
        values: dict[str, str] = {}
        for k, v in attrs:
            values.setdefault(k, "" if v is None else v)
        node = Node(tag, values, self.in_body and tag not in ("html", "head", "body"))
        self.stack[-1].children.append(node)
        self.order.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in ("body", "html", "head"):
            if tag == "head":
                self._close("head")
            return
        self._close(tag)

    def handle_data(self, data):
        if data:
            self.stack[-1].children.append(data)


def parse(html: str) -> _TreeBuilder:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder


def _no_constants(name: str):
    raise ValueError(f"not JSON: {name}")


def load_json(text: str):
    """Parse ``text`` as a browser's JSON.parse does; raise ValueError if it is not JSON."""
    return json.loads(text, parse_constant=_no_constants)


def _js_text(value) -> str | None:
    """A JSON scalar as the text a page script would see; objects stay JSON text."""
    if value is None:
        return None
    if isinstance(value, str):
        return LONE_SURROGATES.sub("\ufffd", value)
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    if isinstance(value, (int, float)):
        return repr(value)
    return LONE_SURROGATES.sub("\ufffd", json.dumps(value, separators=(",", ":"), ensure_ascii=False))


def _number(value) -> float | None:
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    try:
        return float(value)
    except OverflowError:
        return None


def _detail(value) -> dict:
    """One detail label: present, whether it has ``en``, and its value as text or list."""
    en = value.get("en") if isinstance(value, dict) else None
    inner = en.get("value") if isinstance(en, dict) else None
    listed = [_js_text(x) for x in inner] if isinstance(inner, list) else None
    return {"present": value is not None, "has_en": en is not None,
            "value": _js_text(inner), "values": listed}


def _hit(pos: int, hit, labels: frozenset) -> dict:
    if not isinstance(hit, dict):
        return {"hit_pos": pos, "uuid": None, "price": None, "is_premium": None,
                "is_verified_user": None, "created_at": None, "added": None,
                "neighbourhood": None, "details": None}
    details = hit.get("details")
    hood = hit.get("neighbourhood")
    return {
        "hit_pos": pos, "uuid": _js_text(hit.get("uuid")), "price": _number(hit.get("price")),
        "is_premium": hit.get("is_premium") if isinstance(hit.get("is_premium"), bool) else None,
        "is_verified_user": hit.get("is_verified_user")
        if isinstance(hit.get("is_verified_user"), bool) else None,
        "created_at": _number(hit.get("created_at")), "added": _number(hit.get("added")),
        "neighbourhood": _js_text(hood.get("en")) if isinstance(hood, dict) else None,
        "details": {k: _detail(v) for k, v in details.items() if k in labels}
        if isinstance(details, dict) else None,
    }


def read_state(doc, action_type: str, labels: frozenset) -> dict:
    """Navigate the page state: the action list, its first listings action, its hits.

    ``actions_ok`` is false when props.pageProps.reduxWrapperActionsGIPP is not a
    list; ``hits_ok`` is false when the first action of ``action_type`` has no
    hits list; ``hits`` is NULL unless it is a list.
    """
    props = doc.get("props") if isinstance(doc, dict) else None
    page_props = props.get("pageProps") if isinstance(props, dict) else None
    actions = page_props.get("reduxWrapperActionsGIPP") if isinstance(page_props, dict) else None
    if not isinstance(actions, list):
        return {"actions_ok": False, "has_action": False, "hits_ok": None, "hits": None}
    action = next((a for a in actions if isinstance(a, dict) and a.get("type") == action_type),
                  None)
    if action is None:
        return {"actions_ok": True, "has_action": False, "hits_ok": None, "hits": None}
    payload = action.get("payload")
    hits = payload.get("hits") if isinstance(payload, dict) else None
    if not isinstance(hits, list):
        return {"actions_ok": True, "has_action": True, "hits_ok": False, "hits": None}
    return {"actions_ok": True, "has_action": True, "hits_ok": True,
            "hits": [_hit(i, h, labels) for i, h in enumerate(hits)]}


def _classes(node: Node) -> list[str]:
    return node.attrs.get("class", "").split()


def card_fields(card: Node, pos: int, location_class: str) -> dict:
    """Raw fields of one listing card; trimming and parsing happen in Spark."""
    headings, badges, year, kms, location = [], [], [], [], []
    thumbnail = None
    seen_img = False
    for node in card.descendants():
        testid = node.attrs.get("data-testid")
        if testid is not None:
            if testid.startswith("heading-text-"):
                headings.append(node.text())
            if testid == "listing-year":
                year.append(node.text())
            if testid == "listing-kms":
                kms.append(node.text())
            if "-badge" in testid:
                badges.append(node.text())
        if location_class in _classes(node):
            location.append(node.text())
        if node.tag == "img" and not seen_img:
            seen_img = True
            thumbnail = node.attrs.get("src")
    return {
        "card_pos": pos, "href": card.attrs.get("href"), "headings": headings,
        "year_text": "".join(year), "kms_text": "".join(kms), "location_text": "".join(location),
        "thumbnail": thumbnail, "badge_texts": badges, "text": card.text(),
    }


_NO_STATE = {"actions_ok": None, "has_action": None, "hits_ok": None, "hits": None}


def parse_page(html: str | None, location_class: str, action_type: str,
               labels: frozenset) -> dict:
    """State text and validity, the state's hits and the raw card fields of a page."""
    if html is None:
        return {"has_html": False, "state": None, "valid": None, "cards": [], **_NO_STATE}
    tree = parse(html)
    state = None
    cards = []
    for node in tree.order:
        if node.tag == "a" and node.attrs.get("data-testid", "").startswith(CARD_PREFIX):
            cards.append(card_fields(node, len(cards), location_class))
        if state is None and node.in_body and node.attrs.get("id") == STATE_ID:
            state = node.text()
    out = {"has_html": True, "state": state, "valid": None, "cards": cards, **_NO_STATE}
    if state is not None:
        try:
            doc = load_json(state)
        except (ValueError, RecursionError):
            out["valid"] = False
        else:
            out["valid"] = True
            out.update(read_state(doc, action_type, labels))
    return out


CARD_STRUCT = pa.struct([
    ("card_pos", pa.int32()), ("href", pa.string()), ("headings", pa.list_(pa.string())),
    ("year_text", pa.string()), ("kms_text", pa.string()), ("location_text", pa.string()),
    ("thumbnail", pa.string()), ("badge_texts", pa.list_(pa.string())), ("text", pa.string()),
])

DETAIL_STRUCT = pa.struct([
    ("present", pa.bool_()), ("has_en", pa.bool_()), ("value", pa.string()),
    ("values", pa.list_(pa.string())),
])

HIT_STRUCT = pa.struct([
    ("hit_pos", pa.int32()), ("uuid", pa.string()), ("price", pa.float64()),
    ("is_premium", pa.bool_()), ("is_verified_user", pa.bool_()),
    ("created_at", pa.float64()), ("added", pa.float64()), ("neighbourhood", pa.string()),
    ("details", pa.map_(pa.string(), DETAIL_STRUCT)),
])

PARSED_DDL = (
    "has_html boolean, state string, valid boolean, actions_ok boolean, has_action boolean, "
    "hits_ok boolean, hits array<struct<hit_pos: int, uuid: string, price: double, "
    "is_premium: boolean, is_verified_user: boolean, created_at: double, added: double, "
    "neighbourhood: string, details: map<string, struct<present: boolean, has_en: boolean, "
    "value: string, values: array<string>>>>>, cards array<struct<"
    "card_pos: int, href: string, headings: array<string>, year_text: string, "
    "kms_text: string, location_text: string, thumbnail: string, "
    "badge_texts: array<string>, text: string>>")

PARSED_FIELDS = [("has_html", pa.bool_()), ("state", pa.string()), ("valid", pa.bool_()),
                 ("actions_ok", pa.bool_()), ("has_action", pa.bool_()), ("hits_ok", pa.bool_()),
                 ("hits", pa.list_(HIT_STRUCT)), ("cards", pa.list_(CARD_STRUCT))]


def _arrow_value(name: str, value):
    if name == "hits" and value is not None:
        return [{**h, "details": None if h["details"] is None else list(h["details"].items())}
                for h in value]
    return value


def batches_parser(html_column: str, keep_html: bool, location_class: str,
                   action_type: str, labels: list[str]):
    """The function ``mapInArrow`` runs: adds the parsed columns to each batch.

    Parsed pages take many times the space of their text, so a batch is worked on
    and handed back a few pages at a time.
    """
    wanted = frozenset(labels)

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, _PAGES_PER_STEP):
                batch = whole.slice(at, _PAGES_PER_STEP)
                htmls = batch.column(batch.schema.get_field_index(html_column)).to_pylist()
                parsed = [parse_page(h, location_class, action_type, wanted) for h in htmls]
                arrays = [pa.array([_arrow_value(name, p[name]) for p in parsed], type=t)
                          for name, t in PARSED_FIELDS]
                names = [n for n in batch.schema.names if keep_html or n != html_column]
                cols = [batch.column(batch.schema.get_field_index(n)) for n in names]
                yield pa.RecordBatch.from_arrays(cols + arrays,
                                                 names=names + [n for n, _ in PARSED_FIELDS])

    return run
