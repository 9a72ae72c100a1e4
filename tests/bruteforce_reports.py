"""A plain sequential reading of report payloads, one report at a time, used
to check the distributed extraction. It uses the standard library's HTML
parser, independent of the tokenizer the library runs on executors."""

from __future__ import annotations

import datetime as dt
import re
from html.parser import HTMLParser

from pricepanel.functions.html_tables import decode_payload


class _Grid(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self.stack = [], []

    def _close_cell(self, t):
        if t["cell"] is not None:
            parts, cs, rs = t["cell"]
            text = re.sub(r"[ \t\n\r\f\v]+", " ", "".join(parts)).strip()
            t["row"].append((text or None, cs, rs))
            t["cell"] = None

    def _close_row(self, t):
        self._close_cell(t)
        if t["row"] is not None:
            t["rows"].append(t["row"])
            t["row"] = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            rows = []
            self.tables.append(rows)
            self.stack.append({"rows": rows, "row": None, "cell": None})
        elif self.stack:
            t = self.stack[-1]
            if tag == "tr":
                self._close_row(t)
                t["row"] = []
            elif tag in ("td", "th"):
                self._close_cell(t)
                if t["row"] is None:
                    t["row"] = []
                a = dict(attrs)

                def span(v):
                    try:
                        return max(int(v), 1)
                    except (TypeError, ValueError):
                        return 1

                t["cell"] = ([], span(a.get("colspan")), span(a.get("rowspan")))

    def handle_endtag(self, tag):
        if not self.stack:
            return
        t = self.stack[-1]
        if tag == "table":
            self._close_row(t)
            self.stack.pop()
        elif tag == "tr":
            self._close_row(t)
        elif tag in ("td", "th"):
            self._close_cell(t)

    def handle_data(self, data):
        if self.stack and self.stack[-1]["cell"] is not None:
            self.stack[-1]["cell"][0].append(data)


def grid_tables(content: bytes):
    p = _Grid()
    p.feed(decode_payload(content))
    p.close()
    while p.stack:
        p._close_row(p.stack.pop())
    out = []
    for rows in p.tables:
        grid, carry = [], {}
        for r, row in enumerate(rows):
            cells, col = {}, 0
            for text, cs, rs in row:
                while (r, col) in carry:
                    cells[col] = carry.pop((r, col))
                    col += 1
                for c in range(col, col + cs):
                    cells[c] = text
                    for k in range(1, rs):
                        carry[(r + k, c)] = text
                col += cs
            for k in [k for k in carry if k[0] == r]:
                cells[k[1]] = carry.pop(k)
            grid.append([cells.get(c) for c in range(max(cells) + 1 if cells else 0)])
        width = max((len(g) for g in grid), default=0)
        out.append([g + [None] * (width - len(g)) for g in grid])
    return out


NOTE = re.compile(r"Precio PPP|^ND:|^Nota:|^1/|^2/|Promedio")
NUMBER = re.compile(r"^[+-]?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]*)?$|^[+-]?\.[0-9]+$")


def report_rows(content: bytes, anio: int, mes: int):
    """Raw (estado, ciudad, fecha) -> mean price of one report, or a failure."""
    if len(content) < 1000:
        return "too small"
    tables = [t for t in grid_tables(content) if t]
    if not tables:
        return "no table"
    best = max(range(len(tables)), key=lambda i: (len(tables[i]) * max(len(r) for r in tables[i]), -i))
    table = tables[best]
    header = None
    for i, row in enumerate(table):
        vals = [(v or "").strip(" \t\n\r\f\v\xa0").lower() for v in row[:2]]
        if len(vals) == 2 and vals[0] == "estado" and vals[1] == "ciudad":
            header = i
            break
    if header is None:
        return "no header"
    labels = [(v.strip(" \t\n\r\f\v\xa0") if v is not None else "nan") for v in table[header][2:]]
    body = [row for row in table[header + 1 :]]
    body = [r for r in body if not (r[0] is not None and NOTE.search(r[0])) and len(r) > 1 and r[1] is not None]
    state = None
    filled = []
    for r in body:
        if r[0] not in (None, ""):
            state = r[0]
        filled.append([state] + r[1:])
    runs, prev, run = [], object(), 0
    for r in filled:
        if r[0] != prev:
            run += 1
            prev = r[0]
        runs.append(run)
    drop = set()
    for run in set(runs):
        idx = [i for i, r in enumerate(filled) if runs[i] == run and r[1] == r[0] and r[0] is not None]
        if idx:
            drop.add(idx[-1])
    groups: dict = {}
    for i, r in enumerate(filled):
        if i in drop or r[0] is None:
            continue
        for label, value in zip(labels, r[2:]):
            m = re.search(r"[0-9]+", label)
            if not m:
                continue
            try:
                fecha = dt.date(anio, mes, int(m.group(0)))
            except ValueError:
                continue
            price = None
            if value is not None:
                text = value.strip(" \t\n\r\f\v\xa0")
                if NUMBER.match(text):
                    price = float(text.replace(",", ""))
            groups.setdefault((r[0], r[1], fecha), []).append(price)
    if not groups:
        return "no rows"
    out = {}
    for key, prices in groups.items():
        vals = [p for p in prices if p is not None]
        out[key] = sum(vals) / len(vals) if vals else None
    return out
