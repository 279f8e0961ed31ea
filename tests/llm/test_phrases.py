"""Phrase mining against a direct count over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

from pedalflow.llm import phrases
from tests.llm.corpus import frame

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def direct(rows, least, covered, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for n in range(1, 5):
                counts[lang].update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, count in counts.items():
        best = []
        for phrase, a in count.items():
            if len(phrase) == 1 or a < least:
                continue
            around = [f for other, f in count.items() if len(other) > len(phrase) and f >= least and any(
                other[i:i + len(phrase)] == phrase for i in range(len(other) - len(phrase) + 1))]
            if any(100 * f >= covered * a for f in around):
                continue
            cuts = [(2000000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                    for k in range(1, len(phrase))]
            score, _, left, right = min(cuts)
            best.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def mixed_texts():
    rng = random.Random(3)
    words = ["a", "B", "de", "la", "ça", "New", "york", "x-1", " ", "zzz"]
    rows = []
    for i in range(120):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(60))
        rows.append((i, text + " New York city hall" * (i % 4), rng.choice(["en", "fr", None, ""]), "s", None, None))
    return rows + [(1, None, "en", "s", None, None), (2, "", None, None, None, None), (3, " \n.", "fr", "s", None, None),
                   (4, "hot dog stand " * 3000, "en", "s", None, None), *rows[:7]]


def test_phrases_equal_a_direct_count(spark):
    rows = mixed_texts()
    for least, covered, top in ((5, 80, 2000), (12, 50, 9)):
        got = phrases.mine(frame(spark, rows), least, covered, top).collect()
        assert sorted(map(tuple, got)) == direct(rows, least, covered, top)


def test_a_full_bitmap_changes_nothing(spark):
    rows = mixed_texts()
    got = phrases.mine(frame(spark, rows), 3, most_bits=8 * 4096).collect()
    assert sorted(map(tuple, got)) == direct(rows, 3, 80, 2000)


def test_no_texts_give_no_phrases(spark):
    assert phrases.mine(frame(spark, []), 1).count() == 0
    assert phrases.mine(frame(spark, [(1, None, None, None, None, None)]), 1).count() == 0


def test_rare_phrases_of_frequent_pairs_are_not_merged(spark, monkeypatch):
    # Made-up texts: "a b" and "b c" are frequent, "a b c" is rare.
    rows = [(i, "a b. b c. a b c" if i < 3 else "a b. b c", "en", "s", None, None) for i in range(40)]
    merged, whole = [], phrases._merged
    monkeypatch.setattr(phrases, "_merged", lambda *args: merged.append(whole(*args)) or merged[-1])
    got = phrases.mine(frame(spark, rows), 30).collect()
    assert sorted(map(tuple, got)) == direct(rows, 30, 80, 2000)
    assert merged[-1].filter("count < 30").count() == 0
