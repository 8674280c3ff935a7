import random

import pytest
from texts import ODD, frame

from barworks.llm.line_dedup import dedup_lines


def _near(a, b):
    """Whether two word lists are at most one added, removed or replaced word apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def _near_copy(a, b, min_words, min_chars=12):
    """Whether two lines differ in one word or, if they have few words, in one character that is no digit."""
    words = a.split(" "), b.split(" ")
    if min(map(len, words)) >= min_words:
        return _near(*words)
    digits = [[c for c in line if c in "0123456789"] for line in (a, b)]
    few = max(map(len, words)) < min_words and min(len(a), len(b)) >= min_chars
    return few and digits[0] == digits[1] and _near(list(a), list(b))


def _expected(rows, min_words):
    seen, found = set(), {}
    for i, text in sorted(rows):
        if text is None:
            found[i] = None, 0, 0
            continue
        kept, lines = [], text.split("\n")
        for line in lines:
            bare = line.translate(str.maketrans("\t\r\f\v", "    ")).strip(" ")
            drop = bool(bare) and (bare in seen or any(_near_copy(bare, line, min_words) for line in seen))
            if bare:
                seen.add(bare)
            if not drop:
                kept.append(line)
        found[i] = "\n".join(kept), len(lines), len(lines) - len(kept)
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_lines_equal_brute_force(spark, seed):
    """Lines made up from few words, and changed in a word or two."""
    rng = random.Random(seed)
    bases = [rng.choices("abcdefgh", k=rng.randint(1, 12)) for _ in range(40)]
    rows = list(enumerate(ODD))
    for i in range(100, 160):
        lines = []
        for _ in range(rng.randint(1, 8)):
            words = list(rng.choice(bases))
            for _ in range(rng.choice((0, 0, 1, 1, 2))):
                at = rng.randrange(len(words) + 1)
                words[at : at + rng.randint(0, 1)] = rng.choices("abcdefghxyz", k=rng.randint(0, 1))
            lines.append(rng.choice(("", " ", "\t")) + " ".join(words) + rng.choice(("", "\r", " ")))
        rows.append((i, "\n".join(lines)))
    docs = frame(spark, rows)
    found = dedup_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == _expected(rows, 5)


def test_other_orders_of_the_words_hide_no_copy(spark):
    """The first line has the neighbouring words of the second, in another order."""
    rows = [
        (1, "| 1 | 2 | 4 | 3 | 5 | 6 |\n| 1 | 2 | 3 | 4 | 5 | 6 |\n| 1 | 2 | 3 | 4 | 5 | 7 |"),
        (2, "a | b | d | c | e | f | g\na | b | c | d | e | f | g\na | b | c | d | e | f | g h"),
    ]
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in dedup_lines(frame(spark, rows)).collect()}
    assert found == _expected(rows, 5) and [found[i][2] for i in (1, 2)] == [1, 1]


def test_short_lines_and_lines_without_spaces_equal_brute_force(spark):
    """Lines made up from few characters, some of them changed in a character or two."""
    rng = random.Random(5)
    bases = [rng.choices("ab \u65e5\u672c\u8a9e\U0001f60012", k=rng.choice((3, 11, 12, 13, 16, 17, 31, 32, 90))) for _ in range(40)]
    rows = []
    for i in range(80):
        lines = []
        for _ in range(5):
            chars = list(rng.choice(bases))
            for _ in range(rng.choice((0, 1, 1, 2))):
                at = rng.randrange(len(chars) + 1)
                chars[at : at + rng.randint(0, 1)] = rng.choices("abc\u65e57", k=rng.randint(0, 1))
            lines.append("".join(chars))
        rows.append((i, "\n".join(lines)))
    rows.append((100, "Page 12 of 20\nPage 13 of 20\nAll rights reserved.\nAll rights reserved"))
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in dedup_lines(frame(spark, rows)).collect()}
    assert found == _expected(rows, 5) and found[100][2] == 1


def test_empty_table(spark):
    assert dedup_lines(frame(spark, [])).count() == 0
