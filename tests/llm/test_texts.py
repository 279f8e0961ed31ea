"""Packing, token files, near duplicates, repeated passages and likelihoods against direct computations."""

import hashlib
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from pedalflow.llm import hidden_markov, packing, range_coder, repeats, simhash
from tests.llm.corpus import documents, frame

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
NONE = 1 << 62


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_of(name, text, end):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(vocabulary(name)).encode(text or "", add_special_tokens=False).ids, end]


def test_packing_covers_every_id_once(spark):
    rows = documents()
    pieces = packing.pack(frame(spark).coalesce(1), vocabulary("byte_bpe_50k.json"), tiers=(16, 64)).collect()
    found = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.length * 4 == len(p.ids)
        found.setdefault(p.sequence_id, []).append(p)
    for own in found.values():
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) <= 64
    assert sum(sum(p.length for p in own) not in (16, 64) for own in found.values()) <= 1
    total = Counter()
    for p in pieces:
        total.update(zip([p.doc_id] * p.length, range(p.start, p.start + p.length), np.frombuffer(p.ids, "<u4").tolist()))
    expected = Counter()
    for row in rows:
        expected.update((row[0], i, t) for i, t in enumerate(ids_of("byte_bpe_50k.json", row[1], 0)))
    assert total == expected


def test_steps_hold_equal_tokens_over_many_short_texts():
    packer, steps = packing._Packer((16, 64), 1024, partition=3), Counter()
    for batch in range(60):  # each holds less than half a step, every tenth nothing
        full = []
        for doc in range(0 if batch % 10 == 9 else 40):
            packer.add(doc, bytes(4 * (5 + doc % 9)), full)
        packer.pack(full, last=batch == 59)
        rows = packer.rows(full)
        for step, length in zip(rows["step_id"], rows["length"]):
            steps[step] += length
    *whole, last = (steps[s] for s in sorted(steps))
    assert len(whole) > 10 and all(1024 <= n < 1024 + 64 for n in whole) and 0 < last < 1024 + 64
    assert sorted(steps) == list(range(3 << 33, (3 << 33) + len(steps)))


def test_token_blocks_round_trip(spark):
    blocks = range_coder.write_token_blocks(frame(spark), vocabulary("word_bpe_49k.json"), block_ids=500)
    got = sorted((r.doc_id is not None, r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist())
                 for r in range_coder.read_token_blocks(blocks).collect())
    expected, start = [], 0
    for row in sorted(documents(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = ids_of("word_bpe_49k.json", row[1], 1)
        expected.append((row[0] is not None, row[0], start, ids))
        start += len(ids)
    assert got == sorted(expected)


@pytest.mark.parametrize("ids", [[], [5], [0] * 3000, list(range(700)) * 9, [49407, 0] * 2500])
def test_block_coder(ids):
    block = range_coder.encode_block(np.array(ids))
    assert range_coder.decode_block(block).tolist() == ids
    if ids:
        damaged = bytearray(block)
        damaged[-9] ^= 1
        with pytest.raises(ValueError):
            range_coder.decode_block(bytes(damaged[:-4]))


def words_of(text):
    return (text or "").encode().split()


def test_near_duplicates_match_all_pairs(spark):
    rows = documents()
    prints = []
    for row in rows:
        words = words_of((row[1] or "").encode().translate(LOWER).decode())
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)))
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    least = {}
    for row, g in zip(rows, group):
        least[g] = min(least.get(g, NONE), NONE if row[0] is None else row[0])
    expected = Counter((r[0], p - (1 << 64) if p >> 63 else p, least[g]) for r, p, g in zip(rows, prints, group))
    got = simhash.near_duplicates(frame(spark)).collect()
    assert Counter((r.doc_id, r.print, NONE if r.component_id is None else r.component_id) for r in got) == expected
    assert simhash.one_of_each(frame(spark)).count() == len(set(group))


def test_links_at_every_distance(spark):
    pairs = [(1 << 40) * 7919, (1 << 40) * 7919 ^ 0b111, (1 << 40) * 7919 ^ (0b1111 << 60)]
    prints = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in pairs], "print long")
    assert [sorted(r) for r in simhash.links(prints, 3).collect()] == [sorted(pairs[:2])]


@pytest.mark.parametrize("window,anchor", [(50, 8), (12, 5)])
def test_repeats_match_all_windows(spark, window, anchor):
    rows, first = documents(), {}
    # One document holds an earlier document's passage twice, both times in the same surroundings.
    passage = " ".join(rows[0][1].split()[-80:])
    around = " ".join(rows[45][1].split()[:60])[::-1]
    rows.append((60, f"{around} {passage} {around} " * 2, "en", "s0", "x", "y"))
    for row in rows:
        w = words_of(row[1])
        for i in range(len(w) - window + 1):
            k = b" ".join(w[i:i + window])
            first[k] = min(first.get(k, NONE), NONE if row[0] is None else row[0])
    expected = Counter()
    for row in rows:
        w, own = words_of(row[1]), NONE if row[0] is None else row[0]
        keep = [True] * len(w)
        for i in range(len(w) - window + 1):
            if first[b" ".join(w[i:i + window])] < own:
                keep[i:i + window] = [False] * window
        kept = b" ".join(x for x, k in zip(w, keep) if k)
        expected[row[0], len(w), len(w) - sum(keep), hashlib.md5(kept).hexdigest()] += 1
    got = repeats.remove_repeats(frame(spark, rows), window, anchor).select("doc_id", "n_words", "n_removed", F.md5("kept")).collect()
    assert Counter(map(tuple, got)) == expected
    assert any(r[2] for r in got)


def test_forward_recursion_sums_all_paths():
    rng = np.random.default_rng(0)
    start, moves, emits = rng.dirichlet([1] * 2), rng.dirichlet([1] * 2, 2), rng.dirichlet([1] * 3, 2).T
    model = hidden_markov.HiddenMarkovModel(start, moves, emits)
    texts = [np.array([0, 2, 1, 1]), np.array([2])]
    for text, found in zip(texts, hidden_markov.log_likelihood(texts, model)):
        total = 0.0
        for path in np.ndindex(*[2] * len(text)):
            p = start[path[0]] * emits[text[0], path[0]]
            for i in range(1, len(text)):
                p *= moves[path[i - 1], path[i]] * emits[text[i], path[i]]
            total += p
        assert found == pytest.approx(math.log10(total))


def test_training_raises_the_likelihood(spark):
    scored = hidden_markov.score(frame(spark), F.col("doc_id") % 3 != 0, states=3, rounds=4, own_symbols=200)
    rows = scored.collect()
    counts = Counter()
    for row in documents():
        if row[0] is not None and row[0] % 3:
            counts.update([*words_of((row[1] or "").encode().translate(LOWER).decode()), b""])
    total = sum(counts.values())
    expected = Counter()
    for row in documents():
        words = [*words_of((row[1] or "").encode().translate(LOWER).decode()), b""]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        expected[row[0], len(words), sum(counts[w] > 0 for w in words), total, round(base, 6)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == expected
    trained = [r for r in rows if r.doc_id is not None and r.doc_id % 3]
    assert sum(r.score for r in trained) > sum(r.base_score for r in trained)


def test_words_without_a_symbol_learn_their_states(spark):
    # Two made-up topics, each with common and rare words; all rare words end alike, so they share a class.
    rng = random.Random(4)
    common = [[f"{t}{i}" for i in range(6)] for t in "ab"]
    rare = [[f"{t}{i}zz" for i in range(40)] for t in "ab"]
    rows = [(i, " ".join(rng.choice(rare[i % 2] if k % 3 == 0 else common[i % 2]) for k in range(60))) for i in range(200)]
    for own in (0, 1):
        for other in (0, 1):
            rows.append((1000 + 2 * own + other, " ".join([*common[own], *rare[other]] * 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = hidden_markov.score(docs, F.col("doc_id") < 1000, states=2, rounds=8, own_symbols=13)
    found = {r.doc_id: r.score - r.base_score for r in scored.filter("doc_id >= 1000").collect()}
    assert min(found[1000], found[1003]) > max(found[1001], found[1002]) + 3


def test_scoring_leaves_no_shuffle_files(spark):
    def files():
        held = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {name for name in held.mkString(" ").split() if name.startswith("shuffle_")}

    earlier = files()
    scored = hidden_markov.score(frame(spark), F.col("doc_id") % 3 != 0, states=2, rounds=2, own_symbols=50)
    until = time.monotonic() + 20
    while (left := files() - earlier) and time.monotonic() < until:
        time.sleep(0.2)  # Spark removes them in the background
    assert not left
    assert scored.count() == len(documents())


def test_texts_alone_are_scored(spark):
    texts = spark.createDataFrame([("a b a",), (None,), ("a b a",)], "text string")
    found = hidden_markov.score(texts, F.lit(True), states=2, rounds=1).collect()
    assert sorted(r.n_tokens for r in found) == [1, 4, 4]


def test_empty_tables(spark):
    none = frame(spark, [])
    assert packing.pack(none, vocabulary("byte_bpe_50k.json")).count() == 0
    assert range_coder.read_token_blocks(range_coder.write_token_blocks(none, vocabulary("word_bpe_49k.json"))).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert hidden_markov.score(none, F.lit(True), states=2, rounds=1).count() == 0


def test_removed_passages_leave_the_layout_alone(spark):
    rng = random.Random(8)
    passage = " ".join(f"w{rng.randrange(500)}" for _ in range(60))
    texts = [f"one {passage}", f"Title\n\n  first line,\n{passage}\n  second  line\n", f"{passage}", f"end of it:\t{passage} \n", None]
    rows = [(i, t, "en", "s", "x", "y") for i, t in enumerate(texts)]
    kept = repeats.remove_repeats(frame(spark, rows), layout=True).orderBy("doc_id").collect()
    assert [r["kept"] for r in kept] == [texts[0], "Title\n\n  first line,\nsecond  line\n", "", "end of it:\t", ""]
    assert [r["n_removed"] for r in kept] == [0, 60, 60, 60, 0]


def test_token_ids_equal_the_tokenizers_own_for_odd_letters(spark):
    from tokenizers import Tokenizer

    from pedalflow.llm.token_ids import TokenEncoder

    rng = random.Random(5)
    parts = [*"aébZİßñ.,;:!? '\n\t\r  　́̇x12|$-<>‍한中Σŉ\x1c\x85", "<|endoftext|>", "\n\n", "  ", "'s", "KENTİ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder, own = TokenEncoder(vocabulary(name), 7, remembered=5000), Tokenizer.from_file(vocabulary(name))
        for at in range(0, len(texts), 4000):
            some = texts[at:at + 4000]
            ids, counts = encoder.encode(pa.array([*some, None]))
            found = np.split(ids, np.cumsum(counts)[:-1])
            assert [f.tolist() for f in found] == [[*e.ids, 7] for e in own.encode_batch([*some, ""], add_special_tokens=False)]
