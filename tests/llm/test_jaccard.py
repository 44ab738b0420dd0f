"""The Jaccard join against brute force over all pairs."""

import re

import pytest

from nearfield.llm import jaccard_join
from nearfield.llm.jaccard_join import jaccard_components
from rows import frame, made_up_texts


def brute_force(rows, size=5, percent=80):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {k: min(rows[i][0] for i, x in enumerate(label) if x == k) for k in set(label)}
    return {rows[i][0]: (len(s), least[label[i]]) for i, s in enumerate(sets)}


def near_copies():
    """Made-up texts with copies that differ in a few words, around the limit of similarity."""
    rows = made_up_texts(3, 40)
    long = " ".join((t or "") for _, t in rows[:4]).split()
    for step in range(30):
        words = list(long)
        for i in range(step % 9):
            words[(37 * i + 11 * step) % len(words)] = f"new{step % 4}"
        rows.append((200 + step, " ".join(words)))
    base = [f"w{i}" for i in range(40)]
    rows += [(300 + k, " ".join(base[k % 7:40 - k % 5])) for k in range(20)]
    return rows + [(400, "One two"), (401, "one  TWO"), (402, "two one"), (403, None), (404, "  ")]


@pytest.mark.parametrize("task_shingles", [jaccard_join.TASK_SHINGLES, 500])
def test_components(spark, monkeypatch, task_shingles):
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", task_shingles)
    rows = near_copies()
    found = jaccard_components(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows)


def test_odd_rows(spark):
    docs = frame(spark, [(None, "a b c d e f"), (1, "A B c d e f"), (1, "a b c d e f"), (2, None)])
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in jaccard_components(docs).collect())
    assert found == [(0, 2, None), (1, 2, None), (1, 2, None), (2, 0, 2)]
    assert jaccard_components(docs.limit(0)).count() == 0
