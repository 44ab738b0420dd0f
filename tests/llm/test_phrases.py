"""Phrase mining against brute-force counts."""

import random
import re
from collections import Counter, defaultdict

from nearfield.llm.phrases import collocations
from rows import SCHEMA, made_up_texts

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute_force(rows, least, longest, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(own[i:i + n]) for i in range(len(own) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in candidates.items() if len(q) > len(p)):
                continue
            score, _, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_collocations(spark):
    rng = random.Random(5)
    common = "abcdefgh"
    rows = [(i, t, None if i % 7 == 0 else ("en", "fr")[i % 2]) for i, t in made_up_texts(9, 50)]
    for i in range(150):
        words = rng.choices(common, k=rng.randint(0, 30))
        for _ in range(rng.randint(0, 3)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["New  York\tcity", "new york. City", "Élan vital", "a b c d", "x;y"]))
        rows.append((1000 + i, rng.choice(["", " ", "\r\n"]).join(["", *words[:3], ""]) + " ".join(words), rng.choice(["en", "de", None])))
    docs = spark.createDataFrame([(i, t, lang, "s", 0) for i, t, lang in rows], SCHEMA).repartition(5)
    for least, top in ((6, 2000), (12, 3)):
        found = collocations(docs, least, top=top)
        assert found.columns == COLUMNS
        want = brute_force(rows, least, 4, top)
        assert len(want) > 6 and sorted(map(tuple, found.collect())) == want


def test_empty(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, "s", 0), (2, "a", "en", "s", 0)], SCHEMA)).count() == 0
