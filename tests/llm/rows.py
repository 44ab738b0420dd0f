"""Small made-up documents with odd rows, for tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    full = [(i, t, None if i == 3 else "en", f"s{(i or 0) % 3}", len(t or "")) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def made_up_texts(seed: int = 1, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Texts of invented words that share lines, passages and whole texts; some are null, empty or only white space."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeinorstlé", k=rng.randint(1, 9))) for _ in range(400)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    shared, passage = [line(8) for _ in range(5)], line(60)
    out: list[tuple[int | None, str | None]] = []
    for i in range(n):
        parts = [line(rng.randint(1, 40)) for _ in range(rng.randint(1, 6))]
        if rng.random() < 0.5:
            parts.insert(rng.randrange(len(parts) + 1), rng.choice(["", " \t", "  "]) + rng.choice(shared).upper())
        if rng.random() < 0.3:
            parts.insert(rng.randrange(len(parts) + 1), line(3) + " " + passage + " " + line(2))
        out.append((i, "\n".join(parts)))
    out += [(n, None), (n + 1, ""), (n + 2, " \n\t "), (n + 3, out[5][1]), (n + 4, (out[5][1] or "") + " "),
            (n + 5, out[7][1]), (n + 6, "ab " * 300), (n + 7, "x" * 700), (n + 8, (out[9][1] or "").replace("a", "e", 1)),
            (n + 9, "\r\n".join(shared)), (n + 10, "　wide space \x85 " + shared[0]), (n + 11, "ab " * 300)]
    return out
