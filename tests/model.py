"""A plain-Python model of the matching job, used as the brute-force check of the Spark plans.

It reads the input tables with pyarrow and recomputes every result row by row,
following the documented semantics directly, with dicts and loops instead of
joins. Only the stemmer is shared with the library (it has its own tests).
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq

from cantus.functions.porter2 import stem

A = 0.4
K = 10
BATCH_MICROS = 240 * 1_000_000
LINK = re.compile(r"http[^ \t\n\r\f\v]+")
NON_LETTER = re.compile(r"[^a-zA-Z'\- \t\n\r\f\v]")
UNCLEAN = re.compile(r"[^a-zA-Z'\- \t\n\r\f\v]")
WS = re.compile(r"[ \t\n\r\f\v]")
BOX = (-125.00, 24.94, -66.93, 49.59)


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def r6(x: float) -> float:
    return round(x, 6)


def ranks(values: dict, k: int) -> dict:
    """key -> rank (1 + number of strictly greater rounded values), only ranks <= k."""
    rounded = {key: r6(v) for key, v in values.items()}
    ordered = sorted(rounded.values(), reverse=True)
    out = {}
    for key, v in rounded.items():
        rank = 1 + sum(1 for o in ordered if o > v)
        if rank <= k:
            out[key] = rank
    return out


def micros(ts: datetime) -> int:
    return int((ts - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds()) * 1_000_000 + ts.microsecond


def batch_of(ts: datetime) -> datetime:
    m = micros(ts)
    m -= m % BATCH_MICROS
    return datetime.fromtimestamp(m / 1e6, tz=timezone.utc)


class Model:
    def __init__(self, folder: str):
        self.folder = folder
        self._catalog()
        self._feed()

    # ----- catalog -----
    def _catalog(self):
        f = self.folder
        self.stopwords = {re.sub(r"[\r\n]", "", r["word"]) for r in rows(f, "stop_lines")}
        self.excluded = {re.sub(r"[\r\n]", "", r["track_id"]) for r in rows(f, "excluded_ids")}
        mapping = {}
        for r in sorted(rows(f, "stem_map"), key=lambda r: r["line_no"]):
            mapping[r["stem"]] = r["word"]
        self.mapping = mapping
        self.clean = {t for t in mapping if not UNCLEAN.search(t)}
        stop_stems = {stem(w) for w in self.stopwords}
        self.usable = {t: d for t, d in mapping.items() if t in self.clean and t not in stop_stems}
        header = sorted(rows(f, "bow_header"), key=lambda r: r["orig_id"])
        self.header = [(r["orig_id"], r["term"]) for r in header]
        first = {}
        for o, t in self.header:
            if t in self.usable and t not in first:
                first[t] = o
        kept = sorted(first.items(), key=lambda kv: kv[1])
        self.vocab = {t: (i, o, self.usable[t]) for i, (t, o) in enumerate(kept)}
        self.by_orig = {o: i for t, (i, o, d) in self.vocab.items()}
        self.term_of = {i: t for t, (i, o, d) in self.vocab.items()}
        self.display_of = {i: d for t, (i, o, d) in self.vocab.items()}

        lines = rows(f, "bow_rows")
        self.bow_counts = {}
        for r in lines:
            counts = Counter()
            for piece in r["pairs"].split(","):
                if re.fullmatch(r"[0-9]+:[0-9]+", piece):
                    o, c = piece.split(":")
                    counts[int(o)] += int(c)
            self.bow_counts[r["line_no"]] = (r["split"], r["track_id"], counts)
        win = {}
        for r in lines:
            if r["track_id"] not in win or r["line_no"] > win[r["track_id"]]:
                win[r["track_id"]] = r["line_no"]
        self.tracks = set(win)
        self.union = {t: self.bow_counts[ln][2] for t, ln in win.items()}

        meta = {}
        for r in rows(f, "track_lines"):
            title = re.sub(r"[\r\n]", "", r["title"])
            if r["track_id"] and r["song_id"] and r["artist"] and title:
                meta.setdefault(r["track_id"], set()).add((r["artist"], title))
        self.metadata = meta
        remapped = {}
        for t, counts in self.union.items():
            if t in self.excluded:
                continue
            remapped[t] = {self.by_orig[o]: c for o, c in counts.items() if o in self.by_orig}
        self.remapped = remapped
        no_terms = {t for t in self.tracks if not any(o in self.by_orig for o in self.union[t])}
        no_meta = {t for t in self.tracks if t not in meta}
        self.unusable = no_terms | no_meta
        self.index_ids = self.tracks - self.excluded - self.unusable
        counts = {t: remapped[t] for t in self.index_ids}
        self.counts = counts
        self.ntf = {(t, i): A + (1 - A) * c / max(cs.values()) for t, cs in counts.items() for i, c in cs.items()}
        df = Counter(i for cs in counts.values() for i in cs)
        self.df = {i: df.get(i, 0) for i in self.term_of}
        n = len(self.index_ids)
        self.idf = {i: max(math.log(1 + n / (1 + d)), 0.0) for i, d in self.df.items()}
        self.weights = {t: {i: self.ntf[(t, i)] * self.idf[i] for i in cs} for t, cs in counts.items()}
        self.norms = {t: math.sqrt(sum(w * w for w in ws.values())) for t, ws in self.weights.items()}

    # ----- feed -----
    def _feed(self):
        f = self.folder
        self.themes = [(r["theme"], r["needle"]) for r in rows(f, "theme_words")]
        self.records = rows(f, "feed_records")
        self.messages = {}
        for r in self.records:
            m = decode(r["value"])
            if m is not None:
                m["arrived_at"] = r["arrived_at"]
                self.messages[r["record_id"]] = m

    def tokens(self, text: str) -> list[str]:
        cleaned = NON_LETTER.sub("", LINK.sub("", text))
        return [p.lower() for p in cleaned.split(" ") if p != ""]

    def terms(self, text: str) -> list[int]:
        out = []
        for tok in self.tokens(text):
            if WS.search(tok):
                continue
            s = stem(tok)
            if s in self.vocab:
                out.append(self.vocab[s][0])
        return out

    def routed(self, messages=None):
        messages = self.messages if messages is None else messages
        for rid, m in messages.items():
            for theme, needle in self.themes:
                if needle in m["text"]:
                    yield rid, theme

    def term_counts(self, messages=None, batch=None):
        messages = self.messages if messages is None else messages
        counts = defaultdict(Counter)
        for rid, theme in self.routed(messages):
            m = messages[rid]
            b = batch if batch is not None else batch_of(m["arrived_at"])
            for i in self.terms(m["text"]):
                counts[(b, theme)][i] += 1
        return counts

    def query_vectors(self, counts):
        out = {}
        for g, cs in counts.items():
            mx = max(cs.values())
            ws = {i: A + (1 - A) * c / mx for i, c in cs.items()}
            out[g] = (ws, math.sqrt(sum(w * w for w in ws.values())))
        return out

    def cosine(self, queries):
        scores = {}
        for g, (ws, qn) in queries.items():
            if qn == 0:
                continue
            for t, dws in self.weights.items():
                dn = self.norms[t]
                dot = sum(w * dws[i] for i, w in ws.items() if i in dws)
                if dot > 0 and dn > 0:
                    scores[(g, t)] = min(dot / qn / dn, 1.0)
        return scores

    def top_items(self, scores, k=K, strict=False):
        groups = defaultdict(dict)
        for (g, t), s in scores.items():
            groups[g][t] = s
        out = {}
        for g, items in groups.items():
            if strict:
                order = sorted(items, key=lambda t: (-r6(items[t]), t))[:k]
                for pos, t in enumerate(order, 1):
                    out[(g, t)] = (pos, items[t])
            else:
                for t, rk in ranks(items, k).items():
                    out[(g, t)] = (rk, items[t])
        return out

    def top_terms(self, queries, k=K):
        out = {}
        for g, (ws, _) in queries.items():
            for i, rk in ranks(ws, k).items():
                out[(g, i)] = (rk, ws[i])
        return out


def decode(value):
    """The message fields of one record value, or None when it is not a message."""
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("text"), str):
        return None

    def as_int(v):
        return v if isinstance(v, int) and not isinstance(v, bool) else None

    def as_float(v):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    user = obj.get("user")
    coords = obj.get("coordinates")
    lon = lat = None
    if isinstance(coords, dict) and isinstance(coords.get("coordinates"), list):
        c = coords["coordinates"]
        lon = as_float(c[0]) if len(c) > 0 else None
        lat = as_float(c[1]) if len(c) > 1 else None
    created = None
    if isinstance(obj.get("created_at"), str):
        parts = obj["created_at"].split(None, 1)
        if len(parts) == 2:
            try:
                created = datetime.strptime(parts[1], "%b %d %H:%M:%S %z %Y")
            except ValueError:
                created = None
    return {
        "text": obj["text"],
        "msg_id": as_int(obj.get("id")),
        "user_id": as_int(user.get("id")) if isinstance(user, dict) else None,
        "created_at": created,
        "lon": lon,
        "lat": lat,
    }


def in_box(m, box=BOX) -> bool:
    west, south, east, north = box
    return m["lon"] is not None and m["lat"] is not None and west <= m["lon"] <= east and south <= m["lat"] <= north


def user_profiles(model: Model) -> dict:
    follows = rows(model.folder, "follows")
    users = {m["user_id"] for m in model.messages.values() if m["user_id"] is not None}
    users |= {f["follower_id"] for f in follows}
    sources = {u: {u} for u in users}
    for f in follows:
        sources[f["follower_id"]].add(f["followee_id"])
    by_sender = defaultdict(Counter)
    for m in model.messages.values():
        if m["user_id"] is not None:
            for i in model.terms(m["text"]):
                by_sender[m["user_id"]][i] += 1
    profiles = {}
    for u, srcs in sources.items():
        c = Counter()
        for s in srcs:
            c.update(by_sender.get(s, {}))
        if c:
            mx = max(c.values())
            ws = {i: A + (1 - A) * n / mx for i, n in c.items()}
            profiles[u] = (ws, math.sqrt(sum(w * w for w in ws.values())))
    return profiles


def archive_blocks(model: Model, size: int) -> dict:
    lines = sorted(rows(model.folder, "archive_lines"), key=lambda r: r["line_no"])
    n_blocks = len(lines) // size
    seen = defaultdict(set)
    for seq, r in enumerate(lines[: n_blocks * size]):
        value = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        m = decode(value)
        if m is not None:
            for i in model.terms(m["text"]):
                seen[i].add(seq // size)
    return {i: (len(seen.get(i, ())), n_blocks) for i in model.term_of}


def kmeans(model: Model, k: int, rounds: int) -> dict:
    units = {t: {i: w / model.norms[t] for i, w in ws.items()} for t, ws in model.weights.items()}
    ids = sorted(units)
    cents = [dict(units[t]) for t in ids[:k]]
    assignment = None
    for _ in range(rounds):
        new = {}
        for t in ids:
            best, best_c = 0.0, 0
            for c, cv in enumerate(cents):
                cn = math.sqrt(sum(v * v for v in cv.values()))
                if cn == 0:
                    continue
                cos = sum(x * cv.get(i, 0.0) for i, x in units[t].items()) / cn
                if cos > best + 1e-12:
                    best, best_c = cos, c
            new[t] = best_c
        changed = assignment is None or new != assignment
        assignment = new
        if not changed:
            break
        for c in range(len(cents)):
            members = [t for t in ids if assignment[t] == c]
            if members:
                acc = Counter()
                for t in members:
                    for i, x in units[t].items():
                        acc[i] += x
                cents[c] = {i: v / len(members) for i, v in acc.items()}
    return assignment
