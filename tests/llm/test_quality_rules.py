import base64
import random
import re

from texts import ODD, frame, made_up

from barworks.llm.quality_rules import BANDS, Rules, judge_quality, keep_quality


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen, again = set(), set()
    for w in windows:
        (again if w in seen else seen).add(w)
    covered = {i + k for i, w in enumerate(windows) if w in again for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = len(covered)
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed


def test_counts_equal_brute_force(spark):
    rows = made_up(1, words=12)
    found = judge_quality(frame(spark, rows)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r.doc_id: tuple(r[n] for n in names) for r in found} == {i: _counts(t) for i, t in rows}


def test_only_text_like_prose_is_kept(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(800)]
    prose = " ".join(rng.choices(vocabulary, k=6000))
    noise = " ".join("".join(chr(rng.randint(33, 126)) for _ in range(60)) for _ in range(400))  # made up, like an encoded file
    near_copies = " ".join(f"{prose[:200]} {i}" for i in range(300))
    rows = [(1, prose), (2, noise), (3, near_copies), (4, prose + noise), (5, prose[:600])]
    docs = frame(spark, rows + [(10 + i, t) for i, t in enumerate(ODD)])
    kept = keep_quality(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5]
    assert keep_quality(docs.where("false")).count() == 0


def _prose(rng, size):
    vocabulary = ["".join(rng.choices("eeeetttaaaooiinnsshhrrdlucmfwygpbvk", k=rng.randint(2, 9))) for _ in range(800)]
    return " ".join(rng.choices(vocabulary, k=size))[:size]


def _base64(rng, size):
    """Made up, like an encoded file with a space after every 12 characters."""
    return " ".join(re.findall(".{12}", base64.b64encode(rng.randbytes(size)).decode()))[:size]


def test_every_part_of_a_text_is_judged(spark):
    rng = random.Random(3)
    phrase = "the same few words again and again " * 200
    rows = []
    for size in (2100, 3000, 7900, 12_200):
        part = max(size // 2, 1100) if size < 12_000 else 4000
        prose = _prose(rng, size)
        rows += [(len(rows), prose)]
        for bad in (_base64(rng, part), phrase[:part]):
            rows += [(len(rows), prose[:-part] + bad), (len(rows) + 1, bad + prose[part:])]
    found = {r.doc_id: r for r in judge_quality(frame(spark, rows)).collect()}
    assert [i for i, _ in rows if found[i].kept] == [0, 5, 10, 15]
    assert all(found[i].n_chunks == -(-len(t) // 1024) for i, t in rows)


def test_noise_is_out_of_every_band():
    """At both ends of each band; random letters of less than 1024 bytes can't be told from prose."""
    rng = random.Random(4)
    rules = Rules(min_words=0)
    ends = [b.size for b in BANDS] + [b.size - 1 for b in BANDS[1:]] + [60_000]
    for size in ends:
        letters = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(size))[:size]
        texts = [_prose(rng, size), _base64(rng, size), letters]
        kept = rules.judge([t.encode() for t in texts])[-1].to_pylist()
        assert kept[:2] == [True, False] and not (kept[2] and size >= 1024), size


def test_phrases_repeated_within_prose_are_out_of_every_band():
    """Four in ten words belong to a few phrases, made up to pass the limit on repeated words; short texts are hard to tell."""
    rng = random.Random(5)
    for size in [b.size for b in BANDS if b.size >= 2048]:
        prose = _prose(rng, size).split()
        phrases = [" ".join(rng.choices(prose, k=8)) for _ in range(4)]
        text = " ".join(w if rng.random() < 0.92 else rng.choice(phrases) for w in prose)[:size]
        judged = Rules().judge([text.encode()])
        assert [judged[8][0].as_py(), judged[9][0].as_py()] == [False, False], size
