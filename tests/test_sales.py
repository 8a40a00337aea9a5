import pytest

from quarry.plans import flights, sales, shoppers


def test_broken_rows_are_stored_with_their_reference(spark, odd, tmp_path):
    counts = {r.reference: r.n_orphan for r in sales.check_references(spark, odd, str(tmp_path)).collect()}
    for name, n in counts.items():
        stored = spark.read.parquet(f"{tmp_path}/{name}")
        assert stored.count() == n == stored.where(stored["reference"] == name).count()


def test_case_accents_and_spaces_of_names_do_not_matter(spark, tmp_path):
    # Made-up shoppers.
    rows = [(1, "  ANA S\u00f3", "sp"), (2, "Ana\u00a0 So", " SP\t"), (3, "Ana So\u0301", "SP"), (4, "Ana So", "RJ"),
            (5, "Ana So", None), (6, None, "SP"), (7, None, "SP"), (8, " ", "SP"), (9, "", "SP"), (10, "ana  so", "Sp")]
    spark.createDataFrame(rows, "idcliente long, cliente string, estado string").write.parquet(f"{tmp_path}/shoppers.parquet")
    got = sorted(tuple(r) for r in shoppers.duplicate_shoppers(spark, str(tmp_path)).collect())
    assert got == [(k, "ana so", "SP", 4, 1) for k in (1, 2, 3, 10)]


def test_plain_text_from_sql(spark):
    from quarry.functions.udfs import plain_text, register_sql
    register_sql(spark, "plain_text", plain_text)
    row = spark.sql("SELECT plain_text('  \u00c9T\u00c9 \u00e0   la\nPlage ') AS a, plain_text(NULL) AS b").first()
    assert tuple(row) == ("ete a la plage", None)


def test_destination_frame_keeps_whole_numbers_beside_nulls(spark):
    from quarry.functions.pandas_bridge import from_local, to_local, to_spark
    big = 2**53 + 1
    rows = [("A", "B", big, "2010-summary.json"), ("A", None, None, "2011-summary.json"), ("C", "B", 1, "other.json")]
    table = spark.createDataFrame(rows, "dest_country_name string, origin_country_name string, count long, source_file string")
    frame = flights.flights_by_year(table)
    assert frame.index.name == "dest_country_name" and frame.loc["A", "y2010"] == big
    back = to_spark(frame, "dest_country_name")
    assert {f.dataType.simpleString() for f in back.schema[1:]} == {"bigint"}
    want = [("A", big, *[None] * 5), ("C", *[None] * 6)]
    assert sorted(tuple(r) for r in back.collect()) == want
    local = to_local(back, 10)
    assert sorted(tuple(r) for r in from_local(spark, local).collect()) == want
