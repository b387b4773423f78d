from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loomkit.plans import baskets as B
from loomkit.plans import kv as KV
from loomkit.plans import users as U
from tests.oracle import assert_same_rows

SQL_CASES = [
    (B, "baskets_merged_schema", B.BASKETS_MERGED_SCHEMA_SQL),
    (KV, "kv_table_load", KV.KV_TABLE_LOAD_SQL),
    (KV, "kv_row_count", KV.KV_ROW_COUNT_SQL),
    (KV, "kv_fields_as_strings", KV.KV_FIELDS_AS_STRINGS_SQL),
    (U, "users_to_parquet", U.USERS_TO_PARQUET_SQL),
    (U, "users_partitioned_by_color", U.USERS_PARTITIONED_BY_COLOR_SQL),
]


@pytest.mark.parametrize("module,name,sql", SQL_CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, module, name, sql, folder):
    root = f"{__import__('tests.conftest').conftest.data_root()}/{folder}"
    assert_same_rows(getattr(module, name)(spark, root), root, sql)


def _apriori(baskets, min_support):
    n = len(baskets)
    need = min_support * n
    sets = [frozenset(b) for b in baskets]
    found = {}
    level = {frozenset([i]) for b in sets for i in b}
    while level:
        counts = {c: sum(1 for b in sets if c <= b) for c in level}
        kept = {c: k for c, k in counts.items() if k >= need}
        found.update(kept)
        size = len(next(iter(level))) + 1
        items = sorted({i for c in kept for i in c})
        level = {frozenset(x) for c in kept for i in items for x in [c | {i}] if len(x) == size
                 and all(frozenset(s) in kept for s in combinations(x, size - 1))}
    return found, n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_itemsets_and_rules_match_brute_force(spark, folder):
    root = f"{__import__('tests.conftest').conftest.data_root()}/{folder}"
    raw = [r.items for r in spark.read.parquet(f"{root}/baskets.parquet").select("items").collect()]
    baskets = [{i for i in (b or []) if i is not None} for b in raw]
    want, n = _apriori(baskets, 0.05)
    got = {frozenset(r.items): r.freq for r in B.frequent_itemsets(spark, root, 0.05).collect()}
    assert got == want
    rules = {(frozenset(r.antecedent), r.consequent): r for r in B.association_rules(spark, root, 0.05, 0.3).collect()}
    expected = {}
    for s, f in want.items():
        for y in s if len(s) > 1 else []:
            a = s - {y}
            conf = f / want[a]
            if conf >= 0.3:
                expected[(a, y)] = (conf, f / n, conf / (want[frozenset([y])] / n))
    assert rules.keys() == expected.keys()
    for k, (conf, sup, lift) in expected.items():
        assert rules[k].confidence == pytest.approx(conf)
        assert rules[k].support == pytest.approx(sup)
        assert rules[k].lift == pytest.approx(lift)


def test_kv_table_appends_on_second_run(spark, odd):
    name = "kv_append_check"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    first = KV.kv_table_load(spark, odd, name).count()
    second = KV.kv_table_load(spark, odd, name).count()
    assert second == 2 * first
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_kv_fields_use_given_names(spark, odd):
    df = KV.kv_fields_as_strings(spark, odd, ["k", "v", "extra"])
    assert df.columns == ["k", "v", "extra"]
    assert df.where(F.col("extra").isNotNull()).count() <= df.count()


def test_users_to_parquet_refuses_existing_folder(spark, odd, tmp_path):
    out = str(tmp_path / "users")
    U.users_to_parquet(spark, odd, out)
    with pytest.raises(Exception):
        U.users_to_parquet(spark, odd, out)


def test_partition_folders_per_colour(spark, odd, tmp_path):
    import os

    out = str(tmp_path / "by_color")
    U.users_partitioned_by_color(spark, odd, out)
    folders = {d for d in os.listdir(out) if d.startswith("favorite_color=")}
    colours = {r[0] for r in spark.read.parquet(f"{odd}/users.parquet").select("favorite_color").distinct().collect()}
    assert len(folders) == len(colours)
