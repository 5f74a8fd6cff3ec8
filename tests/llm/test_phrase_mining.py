import random
import re
from collections import Counter, defaultdict

from riskframe.llm import phrase_mining


def plain(rows, support, most):
    n, f, found = Counter(), defaultdict(Counter), []
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, counts in f.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        inside = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * counts[p[i:i + k]]}
        rank = []
        for p, a in phrases.items():
            if p not in inside:
                score, cut = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                rank.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        found += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rank)[:most], 1)]
    return sorted(found)


def test_phrases_equal_plain_counts(spark):
    """Made-up words in many orders, with NULLs, repeated rows, marks, other scripts and a very common phrase."""
    pick = random.Random(3)
    words = ["new", "york", "City", "the", "of", "École", "日本", "x y", "a", "b"]
    rows = [(pick.choice(["en", "fr", None, "und"]), "".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(60))) for _ in range(40)]
    rows += [("en", None), (None, ""), ("fr", " \n,."), *[("en", "in New York City we trust")] * 50, ("fr", "ha " * 500)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(5)
    got = phrase_mining.best_phrases(spark, df, support=6, most=40)
    assert sorted(map(tuple, got.collect())) == plain(rows, 6, 40)


def test_small_blocks_and_empty_tables(spark):
    assert phrase_mining.best_phrases(spark, spark.createDataFrame([], "lang string, text string")).count() == 0
