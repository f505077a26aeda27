"""Brute-force single-process models of the jobs, used as test oracles."""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pyarrow.parquet as pq
import regex

from tests.word_model import word_blocks

CJK = regex.compile(r"[\u3040-\u30FF\u3400-\u9FFF]+")
WORD = regex.compile(r"[\p{L}\p{N}]+")
BLOCK_SPACE = re.compile("[ \t\u00a0\u3000]+")


def uploads(root: str) -> list[dict]:
    return pq.read_table(f"{root}/file_uploads.parquet").to_pylist()


def current(rows: list[dict], as_of=None) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in rows:
        if as_of is not None and r["event_time"] > as_of:
            continue
        cur = best.get(r["path"])
        if cur is None or (r["event_time"], r["upload_id"]) > (cur["event_time"], cur["upload_id"]):
            best[r["path"]] = r
    return {p: r for p, r in best.items() if r["op"] == "put"}


def is_word(path: str, length) -> bool:
    name = path.rsplit("/", 1)[-1]
    return (
        name.lower().endswith(".docx")
        and not name.startswith(("~$", ".", "_"))
        and (length or 0) > 0
    )


def doc_id(path: str) -> int:
    return int(hashlib.md5(path.encode("utf-8")).hexdigest()[:15], 16)


def documents(root: str, as_of=None) -> dict[int, tuple[str, str]]:
    """doc_id -> (path, text) of readable current Word files with text."""
    out = {}
    for path, r in current(uploads(root), as_of).items():
        if not is_word(path, r["length"]):
            continue
        blocks = word_blocks(r["content"])
        if blocks is None:
            continue
        cleaned = [BLOCK_SPACE.sub(" ", t).strip(" ") for _, t in blocks]
        text = "\n".join(t for t in cleaned if t)
        if text:
            out[doc_id(path)] = (path, text)
    return out


def chunks_of(text: str, size: int = 500, overlap: int = 100) -> list[tuple[int, int, str]]:
    step = size - overlap
    n = 1 + max(0, math.ceil((len(text) - size) / step)) if text else 0
    return [(i, i * step, text[i * step: i * step + size]) for i in range(n)]


def sha256(s: str) -> str:
    return hashlib.sha256(s.encode("utf-8")).hexdigest()


def tokens(text: str | None) -> list[str]:
    if text is None:
        return []
    low = text.lower()
    out = []
    for run in CJK.findall(low):
        out.extend([run] if len(run) == 1 else [run[i: i + 2] for i in range(len(run) - 1)])
    out = WORD.findall(CJK.sub(" ", low)) + out
    return out


def hashed_vector(text: str | None, dim: int = 256) -> np.ndarray:
    v = np.zeros(dim)
    for tok in set(tokens(text)):
        h = int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16)
        v[h % dim] += 1 - 2 * ((h // dim) % 2)
    return v


def cosine_topk(queries: dict, corpus: dict, k: int, min_score=None) -> list[tuple]:
    """[(query_id, rank, key, score)] by exact cosine, ties by key."""
    out = []
    for qid, q in queries.items():
        qn = float(q @ q)
        if qn == 0:
            continue
        scored = []
        for key, e in corpus.items():
            en = float(e @ e)
            if en == 0:
                continue
            s = float(q @ e) / math.sqrt(qn * en)
            if min_score is None or s > min_score:
                scored.append((-s, key, s))
        scored.sort()
        for rank, (_, key, s) in enumerate(scored[:k], start=1):
            out.append((qid, rank, key, s))
    return out


def spherical_kmeans(vectors: np.ndarray, start: np.ndarray, max_rounds: int = 20):
    """(centroids, assignment, rounds) by the same rules as the Spark job."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cur = start.astype(np.float64)
    prev_assign = None
    rounds = 0
    assign = None
    while rounds < max_rounds:
        rounds += 1
        cos = (unit @ cur.T) / np.linalg.norm(cur, axis=1)[None, :]
        assign = np.argmax(cos, axis=1)
        new = cur.copy()
        for c in range(len(cur)):
            members = unit[assign == c]
            if len(members):
                s = members.sum(axis=0)
                new[c] = s / np.linalg.norm(s)
        changed = prev_assign is None or bool((assign != prev_assign).any())
        prev_assign, cur = assign, new
        if rounds > 1 and not changed:
            break
    return cur, assign, rounds
