"""Documents made up for the tests: random prose, copies and odd rows."""

import random

ODD = [
    None,
    "",
    " \n\t ",
    "one",
    "One  one\r\none",
    "\n\nlast line\n",
    "caf\u00e9 na\u00efve \u65e5\u672c\u8a9e \U0001f600 don't <|endoftext|> \u00a0x\u2003y e\u0301",
    "### $$$ || <<>> 100%",
    "word " * 30_000,
]


def made_up(seed, n=60, words=400):
    """``(doc_id, text)`` rows, some of them copies of others but for white space."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(words)]
    texts = list(ODD)
    for _ in range(n):
        lines = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 14))) for _ in range(rng.randint(1, 12))]
        texts.append("\n".join(lines))
    texts += [t.replace(" ", "  ") for t in texts[len(ODD) : len(ODD) + 5]] + texts[len(ODD) : len(ODD) + 3]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def frame(spark, rows):
    """The rows with further columns, among them names that operators use inside."""
    return spark.createDataFrame(
        [(i, t, "x", None, 1) for i, t in rows], "doc_id long, text string, size string, best string, bucket int"
    )
