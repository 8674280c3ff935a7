"""Line deduplication: lines equal to an earlier one but for a single word or character.

A deletion neighbourhood finds them without comparing lines in pairs. A line
emits a key for itself and one for each way to leave a word out. Two lines that
differ in one replaced word share the key that leaves it out at its place; a
line with one word more than another has the other's own key among its own.
Lines under the same key are all within the bound of each other, or of the one
line that owns the key, so the earliest is found by an aggregate alone.

Only lines that can have a partner emit keys: with a single word changed, the
first or the last words of two lines are the same, up to half of the line. They
leave out words of the rest alone.

A key joins the half that lines share with a hash of the words that are left, each
taken with its place among them, so other orders of the same words have other keys.
The hashes for all places come from one running sum over the line, which makes each
key cheap for long lines too. Should two hashes be equal by chance, the words of a
line are still compared with those of the earlier line before it is dropped.

Lines of few words, and lines of languages that put no spaces between words, go the
same way with characters in place of words. There a digit is never the difference:
dates, prices and numbers of chapters are alike without being copies.

Everything here is a DataFrame operation; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources import storage
from ..sources.layers import new_run_dir

# Lines of fewer words are compared by characters: one word is too much of them.
MIN_WORDS = 5
# Of those, shorter ones count as copies only when they are equal.
MIN_CHARS = 12


def _line_id(line: Column) -> Column:
    return F.unhex(F.md5(line))


def _lines(docs: DataFrame) -> DataFrame:
    """Each line with a word: ``doc_id, pos, line``, without the space around it."""
    return docs.select("doc_id", F.posexplode(_split_lines(F.col("text"))).alias("pos", "line")).select(
        "doc_id", "pos", F.trim("line").alias("line")
    ).where("line != ''")


def _split_lines(text: Column) -> Column:
    """A text's lines, with spaces for all other white space. Few texts have any, and looking is cheap."""
    other = reduce(or_, (F.contains(text, F.lit(c)) for c in "\t\r\f\v"))
    return F.split(F.when(other, F.regexp_replace(text, "[\t\r\f\x0b]", " ")).otherwise(text), "\n")


def _word_count(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _units(line: Column, min_words: int) -> Column:
    """The line's words, or its characters where it has fewer words than ``min_words``."""
    return F.when(_word_count(line) >= min_words, F.split(line, " ")).otherwise(F.split(line, ""))


def _half(units: Column) -> Column:
    """The greatest power of two up to half of a number of words or characters."""
    return F.pow(F.lit(2), F.floor(F.log2(units / 2))).cast("int")


def _half_keys(units: Column, ends: Callable[[Column], Column]) -> Column:
    """Hashes of the first and of the last ``_half(units)`` words or characters, which ``ends`` gives.

    A line of one less may use the next lower power, so such a line gives the keys
    of both.
    """
    half = _half(units)
    return F.when(half * 2 == units, F.concat(ends(half), ends((half / 2).cast("int")))).otherwise(ends(half))


def _line_keys(line: Column, min_words: int, min_chars: int) -> Column:
    """The half keys of a line, by words or by characters; null for lines that only match when equal."""
    words, chars = _word_count(line), F.length(line)

    def word_ends(half: Column) -> Column:
        first, last = (F.call_function("substring_index", line, F.lit(" "), k) for k in (half, -half))
        return F.array(F.xxhash64(half, F.lit("first"), first), F.xxhash64(half, F.lit("last"), last))

    def char_ends(half: Column) -> Column:
        digits = F.regexp_replace(line, "[^0-9]+", "")
        first, last = F.substr(line, F.lit(1), half), F.substr(line, -half)
        return F.array(
            F.xxhash64(half, F.lit("first characters"), digits, first),
            F.xxhash64(half, F.lit("last characters"), digits, last),
        )

    return F.when(words >= min_words, _half_keys(words, word_ends)).when(
        chars >= min_chars, _half_keys(chars, char_ends)
    )


def _whole(words: Column) -> Column:
    """Hash of an array of words: all words' hashes with their places, joined by exclusive or."""
    hashes = F.transform(words, lambda word, i: F.xxhash64(word, i))
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _without_each(words: Column) -> Column:
    """For each word, what turns ``_whole`` of the array into that of the array without the word.

    The words after it move up by one place. What that changes is summed from the
    end, over twice as many words in each step.
    """
    moves = F.transform(words, lambda word, i: F.xxhash64(word, i).bitwiseXOR(F.xxhash64(word, i - 1)))
    steps = F.filter(F.array(*(F.lit(1 << i) for i in range(30))), lambda step: step < F.size(words))
    moved = F.aggregate(
        steps, moves,
        lambda sums, step: F.transform(
            sums, lambda x, i: x.bitwiseXOR(F.coalesce(F.get(sums, i + step), F.lit(0).cast("long")))
        ),
    )
    return F.zip_with(moved, F.transform(words, lambda word, i: F.xxhash64(word, i - 1)), lambda a, b: a.bitwiseXOR(b))


def _same_but_one(a: Column, b: Column) -> Column:
    """Whether two word arrays are equal but for one word added, removed or replaced."""

    def common(x: Column, y: Column) -> Column:
        at = F.array_position(F.zip_with(x, y, lambda v, w: v.eqNullSafe(w)), False)
        return F.when(at == 0, F.least(F.size(x), F.size(y))).otherwise(at - 1)

    return common(a, b) + common(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def _stored(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """``rows``, written and read again."""
    path = storage.join(folder, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def near_lines(firsts: DataFrame, docs: DataFrame, min_words: int, folder: str) -> DataFrame:
    """Distinct lines within one word or character of an earlier one, as ``doc_id, pos`` of their first place.

    Most keys belong to one line alone. Those that lines share are written first, so
    that Spark knows their size when it joins them, and all further steps are small.
    """
    size = F.col("n_units")
    length = F.when(F.col("kind") < 2, _half(size)).otherwise((_half(size) / 2).cast("int"))
    is_first = F.col("kind") % 2 == 0
    halves = firsts.where("halves is not null").select(
        "first.doc_id", "first.pos", "n_units", F.posexplode("halves").alias("kind", "half")
    )
    shared = _stored(halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half"), folder, "halves")
    # What differs lies outside the half that two lines share, so only words from there are left out.
    wanted = (
        halves.join(shared, "half", "left_semi")
        .select(
            "doc_id", "pos", "half",
            F.when(is_first, length + 1).otherwise(1).alias("from"),
            F.when(is_first, size).otherwise(size - length).alias("to"),
        )
        .repartition("doc_id")
        .groupBy("doc_id", "pos").agg(F.collect_list(F.struct("half", "from", "to")).alias("halves"))
        .groupBy("doc_id").agg(F.collect_list(F.struct("pos", "halves")).alias("places"))
    )
    found = (
        docs.select("doc_id", "text").join(wanted, "doc_id")
        .select("doc_id", _split_lines(F.col("text")).alias("lines"), F.explode("places").alias("place"))
        .select(
            "doc_id", "place.pos", "place.halves",
            F.trim(F.element_at("lines", F.col("place.pos") + 1)).alias("line"),
        )
    )
    # Below, words stand for characters too.
    words = _stored(found, folder, "lines").select("doc_id", "pos", "halves", _units(F.col("line"), min_words).alias("words"))

    hashed = words.select(
        "doc_id", "pos", "halves", _whole(F.col("words")).alias("whole"), _without_each(F.col("words")).alias("without")
    )
    # Place 0 leaves out nothing.
    places = hashed.select("doc_id", "pos", "whole", "without", F.explode("halves").alias("half")).select(
        "doc_id", "pos", "whole", "without", "half.half",
        F.explode(F.concat(F.array(F.lit(0)), F.sequence("half.from", "half.to"))).alias("place"),
    )
    left = F.when(F.col("place") == 0, F.col("whole")).otherwise(
        F.col("whole").bitwiseXOR(F.get("without", F.col("place") - 1))
    )
    keys = places.select("doc_id", "pos", "place", F.xxhash64("half", left).alias("key"))
    several = _stored(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), folder, "keys")
    keys = _stored(keys.join(several, "key", "left_semi"), folder, "places")

    # A replaced word: the lines left out the same place. An added word: one line owns what the others leave.
    line = F.struct("doc_id", "pos")
    later = keys.where("place > 0")
    replaced = later.groupBy("key", "place").agg(F.min(line).alias("earliest"), F.count(F.lit(1)).alias("n"))
    owned = keys.groupBy("key").agg(
        F.min(F.when(F.col("place") == 0, line)).alias("owner"), F.min(F.when(F.col("place") > 0, line)).alias("longer")
    ).where("owner is not null and longer is not null")
    pairs = (
        later.join(replaced.where("n > 1"), ["key", "place"]).select(line.alias("first"), "earliest")
        .unionByName(later.join(owned, "key").select(line.alias("first"), F.col("owner").alias("earliest")))
        .unionByName(owned.select(F.col("owner").alias("first"), F.col("longer").alias("earliest")))
        .where("earliest < first")
        .distinct()
    )
    own = words.select(line.alias("first"), "words")
    earlier = words.select(line.alias("earliest"), F.col("words").alias("earlier_words"))
    return (
        pairs.join(own, "first").join(earlier, "earliest")
        .where(_same_but_one(F.col("words"), F.col("earlier_words")))
        .select("first.doc_id", "first.pos").distinct()
    )


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` and ``n_dropped``.

    Lines are compared over all documents, in order of ``doc_id`` and place, without
    the space around them. The earliest of equal lines stays. A line of ``min_words``
    words or more also goes when an earlier one differs from it in one word, whether
    that line itself stays or not. A line of fewer words and ``min_chars`` characters or
    more goes when an earlier such line differs from it in one character that is no
    digit. Words are what single spaces part. Lines without a word stay. A null text stays null. ``doc_id`` is unique; all columns are kept, but
    for ``n_lines`` and ``n_dropped``, which are replaced.
    """
    folder = new_run_dir(docs.sparkSession, "line-dedup")
    lines = _lines(docs)
    words = _word_count(F.col("line"))
    place = F.struct("doc_id", "pos")
    marked = lines.select(
        "doc_id", "pos", _line_id(F.col("line")).alias("id"),
        F.when(words >= min_words, words).otherwise(F.length("line")).alias("n_units"),
        _line_keys(F.col("line"), min_words, min_chars).alias("halves"),
    )
    grouped = marked.groupBy("id").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"),
        F.first("n_units").alias("n_units"), F.first("halves").alias("halves"),
    )
    firsts = _stored(grouped, folder, "firsts")
    repeated = firsts.where("copies > 1").select("id", "first")
    copies = (
        marked.select("doc_id", "pos", "id").join(repeated, "id").where(place != F.col("first")).select("doc_id", "pos")
    )
    dropped = (
        copies.unionByName(near_lines(firsts, docs, min_words, folder))
        .groupBy("doc_id").agg(F.collect_set("pos").alias("_dropped"))
    )
    split = F.split("text", "\n")
    kept = F.array_join(F.filter(split, lambda line, i: ~F.array_contains("_dropped", i)), "\n")
    return (
        docs.join(dropped, "doc_id", "left")
        .withColumn("n_lines", F.coalesce(F.size(split), F.lit(0)).cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept))
        .drop("_dropped")
    )
