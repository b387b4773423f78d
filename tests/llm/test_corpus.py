"""Corpus operators on small made-up texts, against brute-force versions where one exists."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomkit.llm import decontamination, language_id, line_dedup, mixing, near_duplicates, nearest_neighbours, quality, sharding, substring_dedup, toxicity
from loomkit.llm.components import connected_components
from loomkit.llm.fm_index import FMIndex

SHAPE = "doc_id bigint, text string, lang string, source string, score double, size string, rate string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(n=60, seed=3):
    """Invented word salad: copies, edited copies, shared passages and lines, and odd rows."""
    draw = random.Random(seed)
    vocabulary = [a + b for a in "ka lo mi ru te".split() for b in "na si vo xu ze bri qua".split()]
    passage = " ".join(draw.choices(vocabulary, k=50))
    texts = []
    for i in range(n):
        words = draw.choices(vocabulary, k=draw.choice([3, 30, 90]))
        if i % 5 == 1:
            words = texts[-1].split(" ")
            words[len(words) // 2] = "changed"
        if i % 7 == 3:
            words.insert(len(words) // 2, passage)
        texts.append(" ".join(words[:20]) + ("\n" + " ".join(words[20:]) if len(words) > 20 else ""))
    return texts + [texts[0], texts[0].upper(), None, "", " \n ", "one", "one", "é" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", None, None, "1", None) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SHAPE).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SHAPE)


def _groups(rows, links):
    parent = {r: r for r in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {r: root(r) for r in rows}


def test_components_match_union_find(spark):
    draw = random.Random(1)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    wanted = _groups({x for a, b in links if a != b for x in (a, b)}, links)
    assert {r.id: r.component for r in found.collect()} == wanted


@pytest.mark.parametrize("length", [1, 2, 5])
def test_near_duplicates_match_all_pairs(docs, length):
    sets = {}
    for r in docs.collect():
        words = WORD.findall((r.text or "").lower())
        n = min(length, len(words))
        sets[r.doc_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    wanted = _groups(sets, links)
    found = near_duplicates.near_duplicate_groups(docs, length).collect()
    assert {r.doc_id: r.component_id for r in found} == wanted
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(v) for k, v in sets.items()}
    assert len(set(wanted.values())) == near_duplicates.drop_near_duplicates(docs, length).count() < len(sets)


def test_repeated_passages_match_all_windows(docs):
    rows = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    seen = {}
    for words in rows.values():
        for i in range(len(words) - 34):
            seen[tuple(words[i : i + 35])] = seen.get(tuple(words[i : i + 35]), 0) + 1
    wanted = {}
    for doc, words in rows.items():
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        wanted[doc] = (len(words), len(gone), kept)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert found == wanted and any(n for _, n, _ in wanted.values())
    digests = {r.doc_id: r.kept_sha256 for r in substring_dedup.remove_repeated_passages(docs, digest=True).collect()}
    assert digests == {k: hashlib.sha256(t.encode()).hexdigest() for k, (_, _, t) in wanted.items()}


def test_common_passages_are_not_gathered(docs, monkeypatch):
    wanted = sorted(substring_dedup.remove_repeated_passages(docs).collect())
    search = substring_dedup._search

    def watched(window):
        def run(batches):
            batches = list(batches)
            anchors = [a for b in batches for a in b.column(0).to_pylist()]
            assert all(anchors.count(a) <= 4 for a in set(anchors))
            yield from search(window)(iter(batches))

        return run

    monkeypatch.setattr(substring_dedup, "_search", watched)
    monkeypatch.setattr(substring_dedup, "INDEX_WORDS", 4 * 35)
    assert sorted(substring_dedup.remove_repeated_passages(docs).collect()) == wanted


def test_fm_index_finds_repeats():
    text = np.array([1, 2, 3, 1, 2, 3, 4, 0, 2, 3, 4, 0])
    assert FMIndex(text, 3).repeated(text, np.array([0, 1, 2, 3, 4, 8]), 3).tolist() == [0, 3, 4, 8]


def test_similar_lines_match_all_pairs(docs):
    seen, kept = [], {}
    for r in sorted(docs.collect()):
        kept[r.doc_id] = []
        for i, line in enumerate(r.text.split("\n") if r.text is not None else []):
            words = set(WORD.findall(line))
            if not words or not any(100 * len(words & s) >= 80 * len(words | s) for s in seen):
                kept[r.doc_id].append(i)
            seen += [words] if words else []
    assert {r.doc_id: r.kept for r in line_dedup.kept_lines(docs).collect()} == kept
    cut = line_dedup.drop_similar_lines(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()


def test_similar_long_lines_match_all_pairs(spark):
    """Made-up lines of 25 to 160 words, each a variant of one of a few lines, around the sizes where filters change."""
    draw = random.Random(8)
    lines = []
    for size in (26, 33, 60, 66, 72, 130, 140):
        base = [f"w{draw.randrange(400)}" for _ in range(size)]
        for _ in range(12):
            kept = [w for w in base if draw.random() > 0.08]
            lines.append(kept + [f"w{draw.randrange(400)}" for _ in range(draw.randrange(size // 8))])
    draw.shuffle(lines)
    data = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "doc_id bigint, text string")
    sets = [set(words) for words in lines]
    gone = {i for i, b in enumerate(sets) if any(100 * len(a & b) >= 80 * len(a | b) for a in sets[:i])}
    assert 10 < len(gone) < 70
    assert {r.doc_id for r in line_dedup.kept_lines(data).where("n_removed = 1").collect()} == gone


def test_few_other_lines_travel_with_the_wanted(spark):
    data = spark.createDataFrame([(i, "\n".join(f"line {i} {j}" for j in range(10))) for i in range(2000)] + [(None, "a"), (7, None)], "doc_id bigint, text string")
    wanted = line_dedup._lines(data).where("doc_id % 20 = 0 and line_no = 3").select("doc_id", "line_no")
    among = line_dedup._lines_among(data, wanted)
    assert among.join(wanted, ["doc_id", "line_no"], "left_semi").count() == 100
    assert among.count() < 200


def test_rare_words_come_first(spark):
    """Lines are looked up by their first words, so among many words the single ones must lead."""
    rows = [(i, f"often{i % 3000} single{i}") for i in range(30_000)]
    data = spark.createDataFrame(rows, "doc_id bigint, text string")
    ordered = line_dedup._ordered(F.col("text"), line_dedup._commonness(data))
    single = F.xxhash64(F.split("text", " ")[1])
    led = data.where(ordered[0].bitwiseAND((1 << 56) - 1) == F.shiftrightunsigned(single, 8)).count()
    assert led > 0.95 * len(rows)


def test_ordered_words_are_plain_numbers(spark):
    """Arrays that can't hold nulls are sorted without an object for each word."""
    data = spark.createDataFrame([(1, " b a\tb  c "), (2, "")], "doc_id bigint, text string")
    found = data.select("doc_id", line_dedup._ordered(F.col("text"), line_dedup._commonness(data)).alias("words"))
    assert not found.schema["words"].dataType.containsNull
    sets = {r.doc_id: r.words for r in found.collect()}
    assert len(sets[1]) == 3 and sets[1] == sorted(set(sets[1])) and sets[2] == []


def test_shards_are_even_and_places_gapless(docs):
    rows = sharding.shard_places(docs, 4).collect()
    assert len(rows) == docs.count()
    for shard in range(4):
        places = sorted(r.place for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    sizes = {k: 100 + k for k in range(200)}
    placed = sharding.pack_slots(sizes, 4, 200)
    grown = sharding.rebalance(placed, sizes, 5)
    loads = [sum(sizes[k] for k, s in grown.items() if s == shard) for shard in range(5)]
    assert max(loads) - min(loads) <= 0.06 * sum(loads) / 5
    assert all(grown[k] == placed[k] or grown[k] == 4 for k in placed)
    assert set(sharding.rebalance(placed, sizes, 3).values()) == {0, 1, 2}


def test_stored_slot_map_moves_on(spark, tmp_path):
    rows = [(i, "x" * (i % 50), f"own{i}", i) for i in range(3000)] + [(None, None, None, None)] * 2
    data = spark.createDataFrame(rows, "doc_id bigint, text string, first_place string, place int")
    folder = str(tmp_path / "map")
    first = sharding.assign_shards(data, 4, 256, folder)
    assert sorted(map(tuple, first.select(data.columns).collect()), key=str) == sorted(rows, key=str)
    before = {r.virtual_slot: r.shard for r in first.collect()}
    for shards, version in ((5, 2), (5, 3), (3, 4)):
        now = sharding.reassign_shards(data, shards, folder, tolerance=0.05)
        assert now.columns == first.columns and now.count() == len(rows)
        loads = [r.total for r in now.groupBy("shard").agg(F.sum("size").alias("total")).collect()]
        assert len(loads) == shards and max(loads) - min(loads) <= 0.05 * sum(loads) / shards
        after = {r.virtual_slot: r.shard for r in now.collect()}
        if version == 2:
            assert {after[k] for k in after if after[k] != before[k]} == {4}
        if version == 3:
            assert after == before
        before = after
    assert {r.version for r in spark.read.parquet(folder).select("version").distinct().collect()} == {1, 2, 3, 4}


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(1500, 8)).round(3)
    vectors[10:40] = vectors[5]
    rows = [(i, v.tolist(), "label") for i, v in enumerate(vectors)]
    odd = [(9001, None, ""), (9002, [0.0] * 8, ""), (9003, [float("nan")] * 8, ""), (9004, [None] * 8, ""), (None, [1.0] * 8, "")]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, score string")
    found = {}
    for r in nearest_neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 5, 5, relax=1.0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for query in range(5, 1500, 100):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query]
        assert np.allclose(scores[found[query]], scores[order[:5]])


def test_cut_lines_leave_other_columns_and_repeated_rows(spark):
    rows = [(1, "a b c d e\nf g h", 7, "own"), (2, "f g h\nnew words here", 8, None), (2, "f g h\nnew words here", 8, None), (None, "f g h", 9, "x")]
    data = spark.createDataFrame(rows, "doc_id bigint, text string, kept int, of string")
    found = sorted((tuple(r) for r in line_dedup.drop_similar_lines(data).collect()), key=str)
    assert found == sorted([rows[0], (2, "new words here", 8, None), (2, "new words here", 8, None), rows[3]], key=str)


def test_ties_go_to_smaller_ids(spark):
    """Among 3,000 vectors, 900 are copies of one."""
    draw = np.random.default_rng(11)
    vectors = draw.normal(size=(3000, 48)).astype(np.float32).astype(float)
    vectors[draw.permutation(3000)[:900]] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>").repartition(4)
    found = {}
    for r in nearest_neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    assert len(found) == 300
    for query, ranks in found.items():
        scores = (vectors[query] * vectors).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        assert [ranks[i + 1] for i in range(20)] == order


def test_neighbours_of_mixed_lengths(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(3000, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[::50] *= draw.uniform(0.01, 2, size=(60, 1))
    vectors[7] *= 4
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = nearest_neighbours.nearest_neighbours(table, F.col("vec_id") % 30 == 0, 10).collect()
    wanted = set()
    for query in range(0, 3000, 30):
        order = np.argsort(-(vectors @ vectors[query]))
        wanted |= {(query, int(i)) for i in order[order != query][:10]}
    assert {(r.query_id, r.vec_id) for r in found} == wanted


def test_leaks_found_when_copied_or_edited(spark, docs):
    item = "the quick envoy carried nine sealed letters over the frozen river before dawn and told nobody"
    edited = item.replace("nine sealed", "eight open").replace("nobody", "no one").upper()
    rows = [(1, f"before it {item}, after it"), (2, f"so: {edited}!"), (3, "the quick envoy carried nothing at all today"), (4, None), (5, "")]
    bench = spark.createDataFrame([(70, item, 1), (71, "too short", 1), (72, None, 1), (73, "", 1)], "item_id bigint, text string, score int")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), bench).collect()}
    assert set(found) == {(1, 70), (2, 70)} and found[1, 70] == 1 > found[2, 70]
    assert decontamination.drop_leaking(docs, bench).count() == docs.count()


def test_edited_leaks_found_however_many(spark):
    item = "nine amber kites rose above quiet harbour walls while seven old sailors counted slow bells and drank cold mint tea"
    edited = item.replace("harbour", "village").replace("counted", "ignored").replace("drank", "spilled")
    rows = [(i, f"note {i} says {edited} as of day {i}") for i in range(20)]
    bench = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    found = decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), bench).collect()
    assert {r.doc_id for r in found} == set(range(20))


def test_leaks_match_full_alignment(spark):
    """Copies with edits spread evenly or at random; the texts are made up."""
    draw = random.Random(6)
    items = [[f"w{draw.randrange(900)}" for _ in range(n)] for n in (5, 9, 15, 27, 40)]
    texts = []
    for item in items:
        for step in (2, 3, 4, 5):
            texts.append([f"x{i}" if i % step == step - 1 else w for i, w in enumerate(item)])
            texts.append([w for i, word in enumerate(item) for w in ([word, f"y{i}"] if i % step == 0 else [word])])
            texts.append([w for i, w in enumerate(item) if i % step])
        for _ in range(12):
            texts.append([w if draw.random() < 0.7 else draw.choice(["w1", "w2 w3", ""]) for w in item])
    texts = [" ".join(["so", "w5", *t, "w7", "then"]) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(2)
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    wanted, numbers = {}, {}
    for doc, text in enumerate(texts):
        words = np.array([numbers.setdefault(w, len(numbers)) for w in text.split()])
        for i, item in enumerate(items):
            best, _ = decontamination.align(np.array([numbers.setdefault(w, len(numbers)) for w in item]), words)
            if best >= len(item):
                wanted[doc, i] = best / (2 * len(item))
    assert len(wanted) > 60
    assert {(r.doc_id, r.item_id): r.score for r in decontamination.benchmark_leaks(docs, bench).collect()} == wanted


def test_grammar_tells_kinds_apart():
    model = toxicity.ToxicityModel({"idiot": 2.0, "moro*": 3.0}, np.array([-4.0, 2.0]))
    kinds = {t: dict(+toxicity.clause_matches(t, model)) for t in ("an idiot", "you idiot", "not an idiot", "he said moron", "kill. idiotic")}
    assert kinds["an idiot"] == {"I": 2.0} and kinds["you idiot"] == {"d": 2.0} and kinds["not an idiot"] == {"n": 2.0}
    assert kinds["he said moron"] == {"q": 3.0} and kinds["kill. idiotic"] == {"H": 1.0}

    texts = ["a house", "he said moron", "a moron", "you moron", "they will kill you"]
    none, reported, plain, aimed, threat = toxicity._features(texts, model)[:, 0]
    assert none < reported < plain < aimed and none < threat


def test_size_difference_alone_tells_good_from_bad():
    draw = random.Random(2)
    texts = [" ".join("".join(draw.choices(["ba", "du", "gor", "lim"], k=3)) for _ in range(60)) for _ in range(80)]
    bad = [t.replace(" ", "!! ").upper() for t in texts]
    found = quality.size_differences([*texts[40:], *bad[40:], None, ""], quality._dictionary(texts[:40]), quality._dictionary(bad[:40]))
    assert (found[:40] > 0).all() and (found[40:80] < 0).all() and not found[80:].any()


def _labelled(spark):
    """Made-up corpus: half the texts hold insults, half of the others are tables; two invented languages."""
    draw = random.Random(9)
    rows, labels = [], []
    for i in range(600):
        stems = ("ba", "du", "gor", "lim") if i % 2 else ("éa", "iou", "ché", "tré")
        words = ["".join(draw.choices(stems, k=3)) for _ in range(40)]
        toxic, good = i % 4 < 2, i % 3 > 0
        if toxic:
            words[5::9] = ["scoundrel"] * len(words[5::9])
        rows.append((i, (" " if good else " | ").join(words), "aa" if i % 2 else "bb"))
        labels.append((i, int(good), int(toxic)))
    rows += [(9001, None, "aa"), (9002, "", "bb"), (9003, "123", None), (None, "du lim", "aa")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def test_classifiers_on_held_out_texts(spark):
    docs, labels = _labelled(spark)
    for score, label in ((toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")):
        rows = score(docs, labels)
        assert rows.count() == docs.count() and rows.where("score is null or score < 0 or score > 1").isEmpty()
        held = rows.where("held_out").join(labels, "doc_id")
        assert held.where(F.col("predicted") == F.col(label)).count() >= 0.97 * held.count() > 0
        assert score(docs, labels.limit(0)).count() == docs.count()
    found = language_id.identify_languages(docs)
    held = found.where("held_out").join(docs, "doc_id").where("doc_id < 9000")
    assert held.where("lang = lang_pred").count() == held.count() > 0
    assert {r.doc_id: r.lang_pred for r in found.where("doc_id > 9000").collect()} == {9001: "und", 9002: "und", 9003: "und"}


def test_rare_languages_do_not_blur_the_others(spark):
    docs, _ = _labelled(spark)
    rare = [(7001, "zuk wozz", "cc"), (7002, "", "cc"), (7003, "", "a0"), (7004, "12", "a1")]
    model = language_id.learn_languages(docs.union(spark.createDataFrame(rare, docs.schema)))
    assert model.names == ["aa", "bb", "cc"]
    found = language_id.predict_languages(docs, model).join(docs.where("doc_id < 9000"), "doc_id")
    assert found.count() == found.where("lang = lang_pred").count() == 600
    more = spark.createDataFrame([(1, "wozz zuk zuk wozz", "cc")], docs.schema)
    assert language_id.predict_languages(more, model).first().lang_pred == "cc"


def test_rates_meet_targets(spark):
    docs, _ = _labelled(spark)
    labelled = docs.where("doc_id < 300").select("text", F.col("lang").alias("domain"))
    rows = mixing.mixing_rates(docs, labelled, {"aa": 0.8, "bb": 0.2}).where("tokens > 0")
    a, b = rows.agg(F.sum(F.expr("rate * tokens * domain_p[0]")), F.sum(F.expr("rate * tokens * domain_p[1]"))).first()
    assert abs(a / (a + b) - 0.8) < 0.002
    own = docs.selectExpr("*", "doc_id as rate", "'mine' as copies", "lang as tokens", "1 as domain_p")
    mixed = mixing.mix_documents(own, labelled, {"aa": 0.8, "bb": 0.2})
    assert mixed.columns == own.columns and 0 < mixed.count() < own.count() and mixed.exceptAll(own).isEmpty()
    assert mixing.mix_documents(docs, labelled.limit(0), {"aa": 1.0}).count() == docs.count()


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    labelled = spark.createDataFrame([], "text string, domain string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    for out in (
        near_duplicates.near_duplicate_groups(empty), substring_dedup.remove_repeated_passages(empty), line_dedup.kept_lines(empty),
        sharding.shard_places(empty, 8), toxicity.toxicity_scores(empty, labels), quality.quality_scores(empty, labels),
        language_id.identify_languages(empty), decontamination.benchmark_leaks(empty, bench),
        mixing.mixing_rates(empty, labelled, {"aa": 1.0}), nearest_neighbours.nearest_neighbours(vectors, F.col("vec_id") > 0),
    ):
        assert out.count() == 0
