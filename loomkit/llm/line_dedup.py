"""Remove lines that repeat or nearly repeat an earlier line: an exact set-similarity join.

A line is the set of its words.  Words are ordered from rare to common; two
sets above the similarity threshold then share a word among their first few.
The join on those prefix words applies, before looking at whole sets:

* the length filter: similar sets have similar sizes,
* the positional filter: a late first match leaves too few words to share,
* a bitmap filter: each word flips one of 64 or 128 bits, so sets that differ in more
  bits than words may differ drop out.

None of them loses a pair.  Survivors are verified on the full sets.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.session import write_and_read

# Groups of words that are counted together; every task holds so many numbers.
SLOTS = 1 << 18
# Rows in which they are counted, several groups to a row: Spark keeps so many in its quick table of partial sums.
ROWS = 1 << 16
# Commonness of a group of words: this many steps for each doubling of its count, so seven bits are enough.
STEPS = 4
# Words found this often may belong to a large group of variants of one line.
CROWD = 1024
# Lines of so many words have a bitmap of 128 bits, others of 64.
LONG = 64
# Groups of documents, each with 64 bits that tell which lines may be wanted: so many rows at most go to every task.
FILTER_ROWS = 1 << 20


def _words(text: Column, spaced: Column | None = None) -> Column:
    """Words of a text; most have spaces only, at which splitting is quicker.

    ``spaced`` is the text with spaces for line ends, if it has any.  It is not looked at before it is split: that
    would compute it again for each look.
    """
    others = F.contains(text, F.lit("\t")) | F.contains(text, F.lit("\r")) | F.contains(text, F.lit("\f")) | F.contains(text, F.lit("\x0B"))
    return F.when(others, F.split(text, r"[ \t-\r]+")).otherwise(F.split(text if spaced is None else spaced, " "))


def _has_words(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\x0B\f\r")) != ""


def _word_hashes(line: Column) -> Column:
    return F.array_distinct(F.transform(F.array_remove(_words(line), ""), lambda w: F.xxhash64(w)))


def _lines(docs: DataFrame, *others: str) -> DataFrame:
    rows = docs.where("doc_id is not null and text is not null")
    return rows.select(F.col("doc_id").cast("bigint").alias("doc_id"), *others, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def _level(count: Column) -> Column:
    return F.least(F.floor(STEPS * F.log2(count)), F.lit(127)).cast("int")


def _commonness(docs: DataFrame) -> Column:
    """Level of each of ``SLOTS`` groups of words, as one constant array."""
    words = docs.select(F.explode(_words(F.col("text"), F.replace("text", F.lit("\n"), F.lit(" ")))).alias("word"))
    words = words.select(F.xxhash64("word").bitwiseAND(SLOTS - 1).cast("int").alias("slot"))
    parts = [F.count(F.when((F.col("slot") >= first) & (F.col("slot") < first + ROWS), 1)) for first in range(0, SLOTS, ROWS)]
    counted = words.groupBy(F.col("slot").bitwiseAND(ROWS - 1).alias("row")).agg(*[_level(F.greatest(n, F.lit(1))).alias(f"part_{i}") for i, n in enumerate(parts)])
    counted = counted.toArrow()  # ROWS rows at most
    levels = np.zeros((SLOTS // ROWS, ROWS), np.uint8)
    for i, part in enumerate(levels):
        part[counted["row"].to_numpy()] = counted[f"part_{i}"].to_numpy()
    return F.split(F.lit(",".join(map(str, levels.ravel().tolist()))), ",").cast("array<bigint>")


def _ordered(line: Column, levels: Column) -> Column:
    """A line's words as sorted numbers: the commonness in the high bits, the word's hash below.

    Numbers that are never null are sorted as a plain array of longs, which is much quicker.
    """
    def number(h: Column) -> Column:
        level = F.get(levels, h.bitwiseAND(SLOTS - 1).cast("int"))
        return F.coalesce(F.shiftleft(level, 56).bitwiseOR(F.shiftrightunsigned(h, 8)), F.lit(0).cast("bigint"))

    numbers = F.transform(F.transform(_words(line), lambda w: F.xxhash64(w)), number)
    return F.array_distinct(F.sort_array(F.array_remove(numbers, number(F.xxhash64(F.lit(""))))))


def _bitmaps(words: Column) -> Column:
    """Each bit tells whether an odd number of the words belongs to it: 64 bits, and as many again for long lines."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")

    def flips(words: Column) -> Column:
        return F.aggregate(words, none, lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", one, w.bitwiseAND(63).cast("int"))))

    more = F.when(F.size(words) >= LONG, flips(F.filter(words, lambda w: w.bitwiseAND(64) == 64))).otherwise(none)
    return F.struct(flips(words).bitwiseXOR(more).alias("half_0"), more.alias("half_1"))


def _differing(a: Column | dict[str, Column], b: Column | dict[str, Column], sizes: tuple[Column, Column]) -> Column:
    """Bits that differ; both halves of a long line are laid over each other to compare it with a short one."""
    x, y = (a[half].bitwiseXOR(b[half]) for half in ("half_0", "half_1"))
    mixed = (sizes[0] >= LONG) != (sizes[1] >= LONG)
    return F.when(mixed, F.bit_count(x.bitwiseXOR(y))).otherwise(F.bit_count(x) + F.bit_count(y))


def _ceil(a: Column, b: int) -> Column:
    return F.floor((a + b - 1) / b).cast("int")


def similar_lines(docs: DataFrame, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """The distinct word sets' first lines, and those among them that resemble an earlier line.

    Both have ``doc_id`` and ``line_no``; similarity is the Jaccard index in percent.
    """
    levels = _commonness(docs)
    # A filter on the words themselves would be evaluated below the projection and order them twice.
    lines = _lines(docs).where(_has_words(F.col("line")))
    sets = lines.select("doc_id", "line_no", _ordered(F.col("line"), levels).alias("words"))
    probe = F.size("words") - _ceil(F.size("words") * percent, 100) + 1
    # Half a hash is enough to find candidates by; words of a crowd are below 0.
    crowd = int(STEPS * math.log2(CROWD)) << 56
    half = F.lit(0x7FFFFFFF).cast("bigint")
    prefix = F.transform(F.slice("words", F.lit(1), probe), lambda w: (w.bitwiseAND(half) - F.when(w >= crowd, half + 1).otherwise(0)).cast("int"))
    keyed = sets.select(
        F.xxhash64(F.lit(1), "words").alias("set_a"), F.xxhash64(F.lit(2), "words").alias("set_b"),
        F.struct("doc_id", "line_no", F.size("words").alias("n"), _bitmaps(F.col("words")).alias("bits"), prefix.alias("prefix")).alias("first"),
    )
    # Hashes hardly repeat, so dictionaries of them would only take time.
    firsts = keyed.groupBy("set_a", "set_b").agg(F.min("first").alias("first")).select("first.*")
    firsts = write_and_read(firsts, "lines", {"parquet.enable.dictionary": "false"})

    # One earlier line is reason enough to go, so variants of one line are first held against the earliest of
    # their length.  Only lines that this leaves open look for other partners: no group yields all its pairs.
    # Words of a crowd come last, so the last one tells whether a line has any.
    crowded = firsts.where(F.element_at("prefix", -1) < 0)
    entries = crowded.select("doc_id", "line_no", "n", "bits", F.explode(F.filter("prefix", lambda w: w < 0)).alias("word"))
    earliest = entries.groupBy("word", "n").agg(F.min(F.struct("doc_id", "line_no", "bits")).alias("other"), F.count("*").alias("found"))
    earliest = earliest.where("found > 1").select("word", "n", "other")
    near = _differing(F.col("bits"), F.col("other.bits"), (F.col("n"), F.col("n"))) <= 2 * (F.col("n") - _ceil(F.col("n") * 2 * percent, 100 + percent))
    later = F.struct("doc_id", "line_no")
    earlier = F.struct("other.doc_id", "other.line_no")
    variants = entries.join(earliest, ["word", "n"]).where(near & (earlier < later)).select(earlier.alias("a"), later.alias("b")).distinct()
    settled = write_and_read(_alike(write_and_read(variants, "pairs"), docs, percent), "repeats")

    gone = settled.select("b.*", F.lit(True).alias("gone"))
    lines = firsts.join(gone, ["doc_id", "line_no"], "left").select("doc_id", "line_no", "n", "bits.*", F.col("gone").isNotNull().alias("gone"), "prefix")
    # The left line is the shorter one.  Its partner has as many words or more, so more are shared and fewer must be looked at.
    few = F.slice("prefix", F.lit(1), F.col("n") - _ceil(F.col("n") * 2 * percent, 100 + percent) + 1)
    short, long = (lines.select("doc_id", "line_no", "n", "half_0", "half_1", "gone", F.posexplode(words).alias("at", "word")) for words in (few, F.col("prefix")))
    left, right = ({c: F.col(f"{side}.{c}") for c in short.columns} for side in ("left", "right"))
    shared = _ceil((left["n"] + right["n"]) * percent, 100 + percent)
    x, y = (F.struct(side["doc_id"], side["line_no"]) for side in (left, right))
    candidates = short.alias("left").join(long.alias("right"), left["word"] == right["word"]).where(
        (left["n"] <= right["n"])
        & (left["n"] * 100 >= right["n"] * percent)
        & (_differing(left, right, (left["n"], right["n"])) <= left["n"] + right["n"] - 2 * shared)
        & (F.least(left["n"] - left["at"], right["n"] - right["at"]) >= shared)
        & ((left["n"] < right["n"]) | (x < y))
        & ~F.when(x < y, right["gone"]).otherwise(left["gone"])
    )
    pairs = write_and_read(candidates.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct(), "pairs")
    repeats = settled.union(_alike(pairs, docs, percent))
    return firsts.select("doc_id", "line_no"), repeats.select("b.*")


def _lines_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines of ``docs`` that are ``wanted``, and few others, without a shuffle of the texts.

    Bits shared by several lines let some others through.
    """
    group = F.xxhash64(F.col("doc_id").cast("bigint")).bitwiseAND(FILTER_ROWS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.xxhash64("doc_id", "line_no").bitwiseAND(63).cast("int"))
    bits = wanted.groupBy(group.alias("group")).agg(F.bit_or(bit).alias("bits"))
    some = docs.select("doc_id", "text", group.alias("group")).join(F.broadcast(bits), "group")
    return _lines(some, "bits").where(F.col("bits").bitwiseAND(bit) != 0).drop("bits")


def _alike(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The distinct ``b`` of pairs ``(a, b)`` of lines whose full word sets reach the similarity."""
    wanted = write_and_read(pairs.select(F.explode(F.array("a", "b")).alias("at")).distinct().select("at.*"), "wanted")
    lines = _lines_among(docs, wanted).join(wanted, ["doc_id", "line_no"], "left_semi")
    lines = lines.select(F.struct("doc_id", "line_no").alias("at"), _word_hashes(F.col("line")).alias("words"))
    lines = write_and_read(lines.dropDuplicates(["at"]), "words")
    both = pairs.join(lines.select(F.col("at").alias("a"), F.col("words").alias("left")), "a")
    both = both.join(lines.select(F.col("at").alias("b"), F.col("words").alias("right")), "b")
    common = F.size(F.array_intersect("left", "right"))
    return both.where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("b").distinct()


def kept_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Which lines stay: ``(doc_id, n_lines, n_removed, kept)``, ``kept`` being 0-based line numbers.

    Lines are compared across and within documents, in order of ``doc_id`` and line; a line goes if any earlier line
    is at least ``percent`` alike, removed or not.  Lines without words always stay.  A null text has no lines;
    rows with a null ``doc_id`` keep all of theirs.  Rows that share a ``doc_id`` are taken for repeats of one document.
    """
    firsts, repeats = similar_lines(docs, percent)
    stay = firsts.join(repeats, ["doc_id", "line_no"], "left_anti").groupBy("doc_id").agg(F.collect_list("line_no").alias("found"))
    lines = F.when(F.col("text").isNull(), F.array().cast("array<string>")).otherwise(F.split("text", "\n"))
    blank = F.filter(F.transform("lines", lambda line, i: F.when(~_has_words(line), i)), lambda i: i.isNotNull())
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), lines.alias("lines")).select(
        "doc_id", F.size("lines").alias("n_lines"),
        F.when(F.col("doc_id").isNull() & (F.size("lines") > 0), every).otherwise(blank).alias("always"),
    )
    kept = F.sort_array(F.concat("always", F.coalesce("found", F.array().cast("array<int>"))))
    out = rows.join(stay, "doc_id", "left").select("doc_id", "n_lines", kept.alias("kept"))
    return out.select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_removed"), "kept")


def drop_similar_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with near-repeated lines cut from ``text``; all rows and columns stay.

    Rows that share a ``doc_id`` must be repeats of one row.
    """
    kept = kept_lines(docs, percent).where("n_removed > 0").select(F.col("doc_id").alias("of"), "kept").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    lines = F.split("row.text", "\n")
    cut = F.array_join(F.transform("kept", lambda i: F.get(lines, i)), "\n")
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(cut).alias("text")
    joined = rows.join(kept, F.col("row.doc_id") == F.col("of"), "left")
    return joined.select(*[text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
