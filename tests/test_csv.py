"""CSV files keep any text; the feature table from CSV equals the one from stored tables."""

from collections import Counter

from offerlens.plans import features, jobs
from offerlens.sources.tables import read_csv_table, read_table, write_csv_table

# Text made up for the test, with everything that CSV could damage.
TEXTS = [None, "NA", "n/a", "null", " Dairy ", "Dairy", "\tx\t", "a,b", 'a"b', '"', '""', '"a"', "a\nb", "a\r\nb", "\n", "\r",
         "é 東", "\\", 'a\\"b', "a\\", "'", "#x", " ", "a\n\"b\",\n", '\\"']


def test_any_text_survives(spark, tmp_path):
    rows = [(i, i * 10, a, b) for i, a in enumerate(TEXTS) for b in (TEXTS[i], TEXTS[-i], "x")]
    df = spark.createDataFrame(rows, "item_id long, brand long, brand_type string, category string").coalesce(2)
    for _ in range(2):  # the second run replaces the first
        write_csv_table(df, f"{tmp_path}/products.csv")
        assert Counter(map(tuple, read_csv_table(spark, f"{tmp_path}/products.csv", "products").collect())) == Counter(rows)


def test_empty_text_is_missing_and_money_keeps_its_sign(spark, tmp_path, odd_dir):
    empty = spark.createDataFrame([(1, None, "", "x")], "item_id long, brand long, brand_type string, category string")
    write_csv_table(empty, f"{tmp_path}/products.csv")
    assert tuple(read_csv_table(spark, f"{tmp_path}/products.csv", "products").first()) == (1, None, None, "x")
    lines = read_table(spark, odd_dir, "transactions").limit(2000).cache()
    write_csv_table(lines, f"{tmp_path}/transactions.csv")
    back = read_csv_table(spark, f"{tmp_path}/transactions.csv", "transactions")
    assert Counter(map(tuple, back.collect())) == Counter(
        tuple(None if v == "" else v for v in r) for r in lines.collect())


def test_features_from_csv_equal_those_from_tables(spark, tmp_path, odd_dir):
    names = ("campaigns", "products", "coupon_items", "transactions", "offers")
    tables = {n: read_table(spark, odd_dir, n) for n in names}
    for n in names:
        write_csv_table(tables[n], f"{tmp_path}/raw/{n}.csv")
    got = [features.csv_offer_features(spark, f"{tmp_path}/raw", f"{tmp_path}/features").collect() for _ in range(2)][1]
    tables["products"] = tables["products"].replace("", None, ["brand_type", "category"])
    expected = features.build_offer_features(**tables).drop("id").collect()

    def rounded(rows):
        return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)
    assert len(got) == len(expected) and rounded(got) == rounded(expected)
    assert got[0].__fields__ == jobs.offer_features_lazy(spark, odd_dir).drop("id").columns
