"""HTML tables to rows of cell texts; the per-payload helper behind report
extraction. Spark calls it on Arrow batches of payloads (see
:func:`pricepanel.plans.extraction.extract_html_tables`).

Cells follow the usual table layout rules: ``colspan`` fills several
positions of a row, ``rowspan`` also fills that position in the rows below,
rows shorter than the widest are padded with ``None``. Text has entities
decoded, ASCII white-space runs made one space and white space (U+00A0
included) stripped at both ends; an inner U+00A0 stays. An empty cell is
``None``. Unclosed ``td``, ``th`` and ``tr`` tags are closed by the next one,
and a table nested in a cell is a table of its own.

The page is read with one regular-expression pass over tags and text runs,
which is several times faster than a general HTML parser and enough for
table markup; comments, scripts and styles are skipped. A cell that holds only
text is read as one token, and texts and attributes seen before are not cleaned again.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

_CHARSET = re.compile(rb"""<meta[^>]+charset\s*=\s*["']?\s*([A-Za-z0-9_\-:.]+)""", re.I)
_SKIPPED = re.compile(r"<!--.*?-->|<(script|style)\b.*?</\1\s*>", re.S | re.I)
_ATTRIBUTES = r"""((?:[^>"']++|"[^"]*"|'[^']*')*+)"""
# A cell of text only, any other tag, or text.
_TOKEN = re.compile(
    rf"<[Tt][DdHh](?![A-Za-z0-9]){_ATTRIBUTES}>([^<]*)</[Tt][DdHh]>"
    rf"|<(/?)([A-Za-z][A-Za-z0-9]*){_ATTRIBUTES}>|([^<]+|<)"
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_NUMBER = re.compile(r"\s*([0-9]+)")
_ASCII_SPACE = re.compile(r"[ \t\n\r\f\v]+")
_BODY = re.compile(rb"<body\b", re.I)
# Distinct texts and attributes that a process remembers; longer ones are rare and not worth the room.
REMEMBERED = 20_000
REMEMBERED_LENGTH = 200


def decode_payload(content: bytes) -> str:
    """Decode by the declared charset, else UTF-8, else Windows-1252."""
    body = _BODY.search(content)
    m = _CHARSET.search(content, 0, body.start() if body else len(content))
    if m:
        try:
            return content.decode(m.group(1).decode("ascii"))
        except (LookupError, UnicodeDecodeError):
            pass
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("cp1252", errors="replace")


def _remembered(clean):
    """``clean`` of one text, with its results for short texts kept."""
    known = lru_cache(REMEMBERED)(clean)
    return lambda text: known(text) if len(text) <= REMEMBERED_LENGTH else clean(text)


@_remembered
def _spans(attrs: str) -> tuple[int, int]:
    spans = {"colspan": 1, "rowspan": 1}
    if "span" in attrs.lower():
        # Backwards, since the first of several equal attributes counts.
        for name, value in reversed(_ATTRIBUTE.findall(attrs)):
            number = _NUMBER.match(value.strip("\"'"))
            if name.lower() in spans and number:
                spans[name.lower()] = max(int(number.group(1)), 1)
    return spans["colspan"], spans["rowspan"]


@_remembered
def _cell_text(raw: str) -> str | None:
    if "&" in raw:
        raw = html.unescape(raw)
    text = _ASCII_SPACE.sub(" ", raw).strip()
    return text or None


def _collect(text: str) -> list[list[list[tuple[str | None, int, int]]]]:
    """Every table as a list of rows of (text, colspan, rowspan)."""
    tables: list[list] = []
    stack: list[dict] = []

    def close_cell(t: dict) -> None:
        if t["cell"] is not None:
            parts, colspan, rowspan = t["cell"]
            t["row"].append((_cell_text("".join(parts)), colspan, rowspan))
            t["cell"] = None

    def close_row(t: dict) -> None:
        close_cell(t)
        if t["row"] is not None:
            t["rows"].append(t["row"])
            t["row"] = None

    for m in _TOKEN.finditer(_SKIPPED.sub("", text)):
        attrs, content, closing, tag, tag_attrs, data = m.groups()
        if content is not None:
            if stack:
                t = stack[-1]
                close_cell(t)
                if t["row"] is None:
                    t["row"] = []
                t["row"].append((_cell_text(content), *_spans(attrs)))
            continue
        if data is not None:
            if stack and stack[-1]["cell"] is not None:
                stack[-1]["cell"][0].append(data)
            continue
        tag = tag.lower()
        if tag == "table":
            if not closing:
                rows: list = []
                tables.append(rows)
                stack.append({"rows": rows, "row": None, "cell": None})
            elif stack:
                close_row(stack.pop())
            continue
        if not stack:
            continue
        t = stack[-1]
        if tag == "tr":
            close_row(t)
            if not closing:
                t["row"] = []
        elif tag in ("td", "th"):
            close_cell(t)
            if not closing:
                if t["row"] is None:
                    t["row"] = []
                colspan, rowspan = _spans(tag_attrs)
                t["cell"] = ([], colspan, rowspan)
        elif tag == "br" and t["cell"] is not None:
            t["cell"][0].append(" ")
    while stack:
        close_row(stack.pop())
    return tables


def _layout(rows: list[list[tuple[str | None, int, int]]]) -> list[list[str | None]]:
    """Spread col- and rowspans into a rectangular grid."""
    grid: list[list[str | None]] = []
    # By row, the cells that reach down into it; they win over the row's own.
    pending: dict[int, dict[int, str | None]] = {}
    for r, row in enumerate(rows):
        above = pending.pop(r, {})
        out: dict[int, str | None] = {}
        col = 0
        for text, colspan, rowspan in row:
            while col in above:
                col += 1
            if colspan == rowspan == 1:
                out[col] = text
                col += 1
                continue
            for c in range(col, col + colspan):
                out[c] = text
                for below in range(1, min(rowspan, len(rows) - r)):
                    pending.setdefault(r + below, {})[c] = text
            col += colspan
        out |= above
        grid.append([out.get(c) for c in range(max(out) + 1)] if out else [])
    width = max((len(g) for g in grid), default=0)
    return [g + [None] * (width - len(g)) for g in grid]


def extract_tables(content: bytes) -> list[list[list[str | None]]]:
    """Every table of the payload, in document order, as padded rows of cell texts."""
    return [_layout(rows) for rows in _collect(decode_payload(content))]
