"""Collocations, copied word sequences and vector clusters against brute force, on small rows made up here."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from seatwise.llm.centroid_clusters import cluster_vectors
from seatwise.llm.collocations import collocations
from seatwise.llm.copied_windows import remove_copied_words


def counted_phrases(rows, least, within, top):
    """Collocations by counting every phrase of every piece."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[i:i + size])] += 1
    scored = []
    for (lang, phrase), a in counts.items():
        if len(phrase) == 1 or a < least:
            continue
        longer = [n for (other, long), n in counts.items() if other == lang and len(phrase) == 2 and len(long) == 3
                  and phrase in (long[:2], long[1:]) and n >= least]
        if any(100 * n >= within * a for n in longer):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, k = min((10 ** 6 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
        scored.append((lang, -score, -a, " ".join(phrase).encode(), *cuts[k]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(scored):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def test_collocations_equal_counted_phrases(spark):
    rng = random.Random(4)
    words = ["New", "york", "é", "a", "b", "c", "stock", "market", "the", "of"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " \t", ", ", "\n", " of "])
                     for _ in range(rng.choice([0, 1, 40, 400]))), rng.choice(["en", "de", None])) for _ in range(60)]
    rows += [("new york stock exchange. " * 12, "en"), (None, "en"), ("", None), (" .. ", "fr")]
    table = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, first int").repartition(5)
    for least, within, top in ((3, 50, 2000), (10, 30, 7)):
        found = [tuple(row) for row in collocations(table, least, within, top).orderBy("lang", "rank").collect()]
        assert found == counted_phrases(rows, least, within, top)
    assert collocations(table.limit(0)).count() == 0


def uncopied(texts, width):
    """Kept words of every text, by comparing all windows."""
    words = [re.findall("[^ \t-\r]+", text or "") for text in texts]
    count = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - width + 1) if count[tuple(w[i:i + width])] > 1 for j in range(i, i + width)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


@pytest.mark.parametrize("common", [5000, 3])
def test_copied_words_equal_all_windows(spark, common):
    rng = random.Random(common)
    shared = [[str(rng.randrange(50)) for _ in range(rng.choice([7, 8, 9, 30]))] for _ in range(12)]
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(6)):
            part = rng.choice(shared)
            words += part[rng.randrange(3):] if rng.random() < 0.6 else [rng.choice("äbcdefg") for _ in range(20)]
        texts.append("".join(word + rng.choice([" ", "\n\n", "\t"]) for word in words))
    texts += [None, "", " \n", "x " * 40, "once " * 7 + "once", texts[5], texts[5]]
    table = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id int, text string, gone int")
    found = remove_copied_words(table.repartition(4), 8, 3, common).orderBy("doc_id").collect()
    assert [(row.n_words, row.n_removed, row.kept) for row in found] == uncopied(texts, 8)
    assert all(row.kept_sha256 == hashlib.sha256(row.kept.encode()).hexdigest() for row in found)
    assert remove_copied_words(table.limit(0)).count() == 0


def test_clusters_equal_plain_rounds(spark):
    rng = random.Random(9)
    vectors = {i: [rng.gauss(i % 5, 0.4) for _ in range(6)] for i in range(200)} | {300: [1.0] * 6, 301: [1.0] * 6}
    odd = [(400, None), (401, [1.0] * 5), (402, [None] + [1.0] * 5), (403, [math.nan] * 6), (404, [math.inf] * 6),
           (405, [1e30] * 6)]
    table = spark.createDataFrame([(i, x, 0) for i, x in [*vectors.items(), *odd]],
                                  "vec_id long, embedding array<double>, cluster int")
    points = {i: [math.floor(64 * x) for x in vector] for i, vector in vectors.items()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:7]
    centroids = [points[i] for i in first]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(3):
        own = [[p for p in points.values() if nearest(p)[1] == k] for k in range(7)]
        centroids = [[sum(x) // len(ps) for x in zip(*ps, strict=True)] if ps else c
                     for ps, c in zip(own, centroids, strict=True)]
    best = {i: nearest(point) for i, point in points.items()}
    inertia = Counter()
    for distance, k in best.values():
        inertia[k] += distance
    expected = [(i, k, distance, inertia[k], sum(inertia.values()),
                 hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, (distance, k) in best.items()]
    found = cluster_vectors(table, clusters=7, dimensions=6).orderBy("vec_id").collect()
    assert [tuple(row) for row in found] == expected
    assert cluster_vectors(table.where(F.col("vec_id") >= 400), dimensions=6).count() == 0
