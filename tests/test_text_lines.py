from pyspark.sql import Row

from loomkit.functions.text import space_tokens
from loomkit.operators import words
from loomkit.plans import text_lines
from tests.oracle import assert_same_rows


def test_space_split_rule(spark):
    df = spark.createDataFrame(
        [("a b",), ("",), ("   ",), ("a  b ",), (" a",), ("x\ty",)], "line string"
    )
    got = [r[0] for r in df.select(space_tokens("line")).collect()]
    assert got == [["a", "b"], [""], [], ["a", "", "b"], ["", "a"], ["x\ty"]]


def test_word_count_known(spark):
    df = spark.createDataFrame([("to be  or",), ("",), ("  ",), ("be",)], "line string")
    got = {r.word: r.n for r in words.word_count(df).collect()}
    assert got == {"to": 1, "be": 2, "": 2, "or": 1}


def test_word_count_files_matches_sql(spark, sf001, tmp_path):
    out = str(tmp_path / "wc")
    df = text_lines.word_count_files(spark, sf001, out_dir=out)
    assert_same_rows(df, sf001, text_lines.WORD_COUNT_SQL)
    sorted_words = [r.value for r in spark.read.text(f"{out}/sorted").collect()]
    keys = [line[1:].rsplit(",", 1)[0] for line in sorted_words]
    assert keys == sorted(keys)


def test_longest_line(spark, sf001):
    assert_same_rows(text_lines.longest_line(spark, sf001), sf001, text_lines.LONGEST_LINE_SQL)


def test_longest_line_tie_goes_to_greatest(spark):
    df = spark.createDataFrame([("a b",), ("c d",), ("b a",)], "line string")
    assert words.longest_line(df).collect() == [Row(n_tokens=2, line="c d")]


def test_lines_containing(spark, sf001):
    assert_same_rows(
        text_lines.lines_containing_letters(spark, sf001), sf001, text_lines.LINES_CONTAINING_LETTERS_SQL
    )


def test_lines_by_token_count(spark, sf001):
    df = text_lines.lines_by_token_count(spark, sf001)
    assert_same_rows(df, sf001, text_lines.LINES_BY_TOKEN_COUNT_SQL)
    counts = [r.n_tokens for r in df.collect()]
    assert counts == sorted(counts)


def test_tokens_per_file(spark, sf001, odd):
    assert_same_rows(text_lines.tokens_per_file(spark, sf001), sf001, text_lines.TOKENS_PER_FILE_SQL)
    assert_same_rows(text_lines.tokens_per_file(spark, odd), odd, text_lines.TOKENS_PER_FILE_SQL)


def test_sort_splits_a_count_shared_by_most_lines(spark):
    from pyspark.sql import functions as F

    from loomkit.operators import words

    # Made-up lines: most are empty, so one token count holds most rows.
    rows = [("f", i, "" if i % 10 else "a b c") for i in range(4000)]
    df = spark.createDataFrame(rows, "path string, line_no int, line string")
    out = words.lines_by_token_count(df, tiebreak=("path", "line_no"))
    # Adaptive execution would merge these few rows into one partition; look at the plain range split.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        sizes = [r[1] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(key, before)
    assert max(sizes) < 0.5 * sum(sizes)
    counts = [r.n_tokens for r in out.collect()]
    assert counts == sorted(counts)


def test_sorted_word_count_text(spark, odd, sf001):
    for root in (odd, sf001):
        assert_same_rows(text_lines.word_count_sorted_text(spark, root), root, text_lines.WORD_COUNT_SORTED_TEXT_SQL)
