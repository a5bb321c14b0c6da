"""Runs of repeated words against a search of every period, on small invented texts."""

import hashlib
import random

import numpy as np

from shopsnap.llm.periodic_runs import collapse_runs, find_runs, periodic_run_report


def brute_force(words):
    """Every maximal stretch of four periods and six words or more, with its smallest period."""
    runs, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = q
        while i < n:
            a = i
            while i < n and words[i] == words[i - q]:
                i += 1
            if i - a + q >= max(6, 4 * q) and i > a and (a - q, i - a + q) not in runs:
                runs[a - q, i - a + q] = q
            i += i == a
    return sorted((s, length, q) for (s, length), q in runs.items())


def texts():
    rng = random.Random(8)
    for k in range(500):
        words = rng.choices("abcdefgh"[: 1 + k % 8], k=rng.randrange(60))
        for _ in range(k % 4):
            loop = rng.choices("abcx", k=rng.randrange(1, 9))
            at = rng.randrange(len(words) + 1)
            words[at:at] = (loop * 9)[: rng.randrange(1, 50)]
        yield words


def test_runs_match_brute_force():
    many = [*texts()]
    first = np.cumsum([0, *map(len, many)])
    start, length, period = find_runs(np.array([ord(w) for words in many for w in words]), first)
    owner = np.searchsorted(first, start, "right") - 1
    got = {k: [] for k in range(len(many))}
    for k, s, n, p in zip(owner.tolist(), start.tolist(), length.tolist(), period.tolist()):
        got[k].append((s - first[k], n, p))
    assert [got[k] for k in range(len(many))] == [*map(brute_force, many)]


def test_report_of_whole_texts(spark):
    many = [" ".join(words) for words in texts()][:120] + ["", None, " \n", "É é É é É é É é", "\tdots" + " ." * 90_000]
    rows = [(k, t, "clash", 1) for k, t in enumerate([*many, many[7]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, most int")
    got = {r.doc_id: r for r in periodic_run_report(docs).collect()}
    kept = {r.doc_id: r.collapsed for r in collapse_runs(docs).collect()}
    for key, text, *_ in rows:
        words = (text or "").split()
        runs = brute_force(words) if len(words) < 1000 else [(1, 90_000, 1)]
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        rest = " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        row = got[key]
        assert kept[key] == rest and row.n_runs == len(runs) and (row.start, row.length, row.period) == best
        assert row.exponent_milli == (best[1] * 1000 // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(rest.encode()).hexdigest()
    assert periodic_run_report(docs.limit(0)).count() == 0
