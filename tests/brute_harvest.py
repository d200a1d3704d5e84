"""A plain Python reading of the harvest rules, row by row, to check the Spark jobs against.

It loads the tables whole with DuckDB, so it is only meant for the small test folders.
"""

from __future__ import annotations

import hashlib
import os
import re
from html.parser import HTMLParser

import duckdb

PREFIXES = {
    "NorthgateLibraryCrawler": "https://www.northgate-library.example/pictures/item/",
    "HarbourMuseumCrawler": "https://collection.harbour-museum.example/objects/",
    "ValleyArchiveCrawler": "https://archive.valley-history.example/record/",
    "CoastalGalleryCrawler": "/objects/",
}
BASE = {"CoastalGalleryCrawler": "https://coastal-gallery.example"}
ITEM_PREFIXES = ["https://www.northgate-library.example/pictures/item/",
                 "https://collection.harbour-museum.example/objects/",
                 "https://archive.valley-history.example/record/",
                 "https://coastal-gallery.example/objects/"]


def load(root: str, name: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


class Tags(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags = []

    def handle_starttag(self, tag, attrs):
        d = {}
        for k, v in attrs:
            d.setdefault(k, v)
        self.tags.append((tag, d))


def tags_of(html):
    p = Tags()
    p.feed(html)
    p.close()
    return p.tags


def good(s) -> bool:
    return s["http_status"] is not None and 200 <= s["http_status"] <= 299 and s["error"] is None \
        and s["html"] is not None


def latest(snaps):
    best = {}
    for s in snaps:
        body = s["html"]
        key = (s["fetched_at"], good(s), len(body) if body is not None else -1,
               hashlib.sha256(body.encode()).hexdigest() if body is not None else "",
               s["http_status"] if s["http_status"] is not None else -1, s["error"] or "")
        if s["url"] not in best or key > best[s["url"]][0]:
            best[s["url"]] = (key, s)
    return {u: v[1] for u, v in best.items()}


class Harvest:
    def __init__(self, root: str):
        self.searches = load(root, "searches")
        self.log = load(root, "action_log")
        self.classes = load(root, "classes")
        self.latest = latest(load(root, "page_snapshots"))
        self.frontier = []
        for s in self.searches:
            if s["first_page"] is None or s["last_page"] is None:
                continue
            for p in range(s["first_page"], s["last_page"] + 1):
                self.frontier.append((s["search_id"], p, s["prefix"] + str(p), s["source"]))
        self.logged = {(r["action"], r["url"]) for r in self.log if r["url"] is not None}

    def links(self):
        out = set()
        for sid, page, url, source in self.frontier:
            snap = self.latest.get(url)
            if snap is None or not good(snap):
                continue
            for tag, attrs in tags_of(snap["html"]):
                href = attrs.get("href")
                if tag == "a" and href is not None and href.startswith(PREFIXES[source]):
                    out.add((sid, page, url, href, source))
        return out

    def claimed(self):
        best = {}
        for sid, page, url, link, source in self.links():
            if link not in best or (sid, page) < best[link][:2]:
                best[link] = (sid, page, url, source)
        return best

    def hint(self, prefix):
        found = [(c["config_pos"], c["class"]) for c in self.classes if c["class"] in prefix.upper()]
        return max(found)[1] if found else None

    def item_url(self, link, source):
        return BASE.get(source, "") + link if link.startswith("/") else link

    def details(self, url):
        snap = self.latest.get(url)
        if snap is None:
            return None
        if not good(snap):
            return {"good": False}
        tags = tags_of(snap["html"])
        formats = [a.get("content") or "" for t, a in tags if t == "meta" and a.get("name") == "dc.format"]
        assets = [a.get("href") for t, a in tags if t == "link" and a.get("type") == "image/tif"]
        m = re.search(r"/([0-9]+)", url)
        return {"good": True, "formats": formats, "medium": ",".join(formats),
                "asset": assets[0] if assets else None, "has_asset": bool(assets),
                "id": m.group(1) if m else None}

    @staticmethod
    def reason(d):
        if not d["good"]:
            return "fetch"
        if d["id"] is None:
            return "no_id"
        if not d["has_asset"]:
            return "no_asset"
        return None

    def unprocessed(self):
        return {k: v for k, v in self.claimed().items() if ("image process", k) not in self.logged}

    def item_records(self):
        hints = {s["search_id"]: self.hint(s["prefix"]) for s in self.searches}
        out = set()
        for link, (sid, page, url, source) in self.unprocessed().items():
            d = self.details(self.item_url(link, source))
            if d is None or self.reason(d) is not None:
                continue
            out.add((link, source, d["id"], d["asset"], hints[sid] if hints[sid] is not None else d["medium"]))
        return out

    def item_outcomes(self):
        out = set()
        for link, (sid, page, url, source) in self.unprocessed().items():
            d = self.details(self.item_url(link, source))
            if d is None:
                continue
            r = self.reason(d)
            out.add((link, "SUCCESS" if r is None else "FAILURE", r))
        return out

    def page_outcomes(self):
        rows = {}
        for sid, page, url, source in self.frontier:
            snap = self.latest.get(url)
            if snap is not None and good(snap):
                rows[(sid, page)] = [0, 0, 0, 0, 0]
        for link, (sid, page, url, source) in self.claimed().items():
            r = rows[(sid, page)]
            r[0] += 1
            if ("image process", link) in self.logged:
                r[1] += 1
                continue
            d = self.details(self.item_url(link, source))
            if d is None:
                r[4] += 1
            elif self.reason(d) is None:
                r[2] += 1
            else:
                r[3] += 1
        return {(k[0], k[1], *v) for k, v in rows.items()}

    def work_list(self):
        src = {}
        for sid, page, url, source in self.frontier:
            if url not in src or sid < src[url][0]:
                src[url] = (sid, source)
        out = {(u, "listing", s) for u, (_, s) in src.items() if ("page process", u) not in self.logged}
        isrc = {}
        for sid, page, url, link, source in self.links():
            if link not in isrc or sid < isrc[link][0]:
                isrc[link] = (sid, source)
        out |= {(u, "item", s) for u, (_, s) in isrc.items() if ("image process", u) not in self.logged}
        return out

    def item_pages(self):
        return {u: s for u, s in self.latest.items() if any(u.startswith(p) for p in ITEM_PREFIXES)}

    def formats(self):
        out = set()
        for u, s in self.item_pages().items():
            if good(s):
                d = self.details(u)
                out.add((u, tuple(d["formats"]), d["medium"], d["asset"]))
        return out

    def effective(self):
        hints = {s["search_id"]: self.hint(s["prefix"]) for s in self.searches}
        out = set()
        for link, (sid, page, url, source) in self.claimed().items():
            d = self.details(self.item_url(link, source))
            if d is None or not d["good"]:
                continue
            h = hints[sid]
            out.add((link, h, d["medium"], h if h is not None else d["medium"]))
        return out

    def log_rows(self, date_text):
        out = set()
        for url, kind, source in self.work_list():
            if kind == "item":
                d = self.details(self.item_url(url, source))
                if d is not None:
                    out.add((source, "image process", "SUCCESS" if self.reason(d) is None else "FAILURE", url, date_text))
            else:
                s = self.latest.get(url)
                if s is not None and good(s):
                    out.add((source, "page process", "SUCCESS", url, date_text))
        return out

    def site_records(self):
        sources = {"https://www.northgate-library.example/pictures/item/": "NorthgateLibraryCrawler",
                   "https://collection.harbour-museum.example/objects/": "HarbourMuseumCrawler",
                   "https://archive.valley-history.example/record/": "ValleyArchiveCrawler",
                   "https://coastal-gallery.example/objects/": "CoastalGalleryCrawler"}
        out = set()
        for u in self.item_pages():
            d = self.details(u)
            if d is not None and self.reason(d) is None:
                src = next(v for k, v in sources.items() if u.startswith(k))
                out.add((u, src, d["id"], d["asset"], d["medium"]))
        return out

    def changed_records(self, images):
        pages = {}
        for page, source, number, url, medium in self.site_records():
            key = (-self.latest[page]["fetched_at"].timestamp(), page)
            if (source, number) not in pages or key < pages[source, number][0]:
                pages[source, number] = (key, url, medium)
        held = {}
        for r in images:
            held.setdefault((r["source"], r["id"]), []).append((r["url"], r["medium"]))
        names = {c["class"] for c in self.classes}
        out = set()
        for item, (_, url, medium) in pages.items():
            urls, mediums = {u for u, _ in held.get(item, [])}, {m for _, m in held.get(item, [])}
            news = (url not in urls, medium != "" and medium not in mediums and not mediums & names)
            if item in held and any(news):
                out.add((*item, url, medium, *news))
        return out
