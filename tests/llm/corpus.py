"""Small made-up texts for the tests of the corpus operators, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string"


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def documents(n=40, seed=1):
    """Invented prose with copies, a shared passage, nulls, blanks, a long text, repeated rows and ids; the last two
    columns only clash with names that operators use."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    passage = sentence(rng, words, 70)
    rows = []
    for i in range(n):
        text = sentence(rng, words, rng.randint(1, 160))
        if i % 5 == 0:
            text = f"{text} {passage}. {sentence(rng, words, 20)}"
        rows.append((i, text, "en", f"s{i % 4}", "x", "y"))
    rows += [(n, rows[3][1], "en", "s1", "x", "y"), (n + 1, rows[3][1].upper(), None, None, "x", "y"),
             (n + 2, None, "en", "s1", "x", "y"), (n + 3, "", "en", "s2", "x", "y"), (n + 4, " \n\t ", "en", "s2", "x", "y"),
             (n + 5, sentence(rng, words, 6000), "en", "s3", "x", "y"), (n + 6, "ab " * 120, "en", "s0", "x", "y"),
             (None, rows[5][1], "en", "s0", None, None), (7, rows[7][1], "en", "s3", "x", "y"),
             (7, "another text  under\n the same id, É Ünï", "en", "s3", "x", "y")]
    return rows


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
