from loomkit.plans import catalog


def test_lists_registered_views_and_table(spark, odd):
    before = spark.catalog.currentDatabase()
    rows = {r.name: r for r in catalog.catalog_listing(spark, odd).collect()}
    assert spark.catalog.currentDatabase() == before
    assert set(rows) == set(catalog.VIEW_TABLES) | {catalog.EXTERNAL_TABLE}
    assert rows["cities"].is_temporary is False and rows["points"].is_temporary is True
    assert rows["cities"].n_rows == spark.read.parquet(f"{odd}/cities.parquet").count()
