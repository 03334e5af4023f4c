import math

from parcelflow.operators.indexes import indexed_values, zip_repeat_sales_index

PAIR = "ImportParcelID long, second_trans_id long, first_date string, second_date string, log_price_ratio double"


def test_zip_index_reports_years_with_enough_linked_pairs(spark):
    rows = [("A", 2000, 2001, 0.1)] * 2 + [("A", 2001, 2003, 0.2)] * 2 + [("A", 2002, 2003, 0.5)]
    rows += [("A", 2010, 2011, 1.0)] * 2 + [("B", 2000, 2001, 0.7), (None, 2000, 2001, 0.7), ("A", 2001, 2001, 9.0)]
    pairs = [(i, i, f"{a}-01-01", f"{b}-05-05", r) for i, (_, a, b, r) in enumerate(rows)]
    sales = [(i, i, z) for i, (z, *_) in enumerate(rows)]
    found = zip_repeat_sales_index(spark.createDataFrame(pairs, PAIR),
                                   spark.createDataFrame(sales, "ImportParcelID long, TransId long, region string"), 2)
    expected = [("A", 2000, 2, 1.0), ("A", 2001, 4, math.exp(0.1)), ("A", 2003, 3, math.exp(0.3))]
    assert [(r.region, r.year, r.pairs, round(r["index"] / 100, 9)) for r in found.orderBy("year").collect()] == [
        (z, y, n, round(v, 9)) for z, y, n, v in expected]


def test_last_price_is_carried_forward(spark):
    sales = spark.sql("""SELECT * FROM VALUES
        (1L, 10L, 'X', DATE'2017-01-01', 100.00), (1L, 11L, 'X', DATE'2018-01-01', 200.00), (1L, 9L, 'X', DATE'2018-01-01', 7.00),
        (2L, 12L, 'Y', DATE'2019-02-01', 50.00), (3L, 13L, null, DATE'2018-02-01', 50.00), (4L, 14L, 'X', DATE'2001-02-01', 50.00)
        AS t(ImportParcelID, TransId, FIPS, sale_date, price)""")
    index = spark.sql("SELECT * FROM VALUES ('X', 2018, 100D), ('X', 2019, 150D), (null, 2018, 1D), (null, 2019, 1D) AS t(FIPS, year, index)")
    found = {r.ImportParcelID: (r.TransId, r.value_2019) for r in indexed_values(sales, index, 2019).collect()}
    assert found == {1: (11, 300.0), 2: (12, 50.0), 3: (13, None), 4: (14, None)}
