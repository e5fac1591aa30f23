"""Numbers follow the order whatever the number of ranges."""

from pyspark.sql import functions as F

from harvestry.operators.numbering import number_rows


def test_numbers_equal_a_plain_sort(spark):
    values = [(i * 7919) % 1000 if i % 50 else None for i in range(3000)]
    rows = spark.createDataFrame(list(enumerate(values)), "id int, value int").repartition(7)
    numbered = number_rows(rows, F.col("value").asc_nulls_first(), F.col("id").desc())
    got = [(r.id, r.position) for r in numbered.orderBy("position").collect()]
    wanted = sorted(enumerate(values), key=lambda r: (r[1] is not None, r[1] or 0, -r[0]))
    assert got == [(id_, n) for n, (id_, _) in enumerate(wanted, 1)]


def test_an_empty_table_stays_empty(spark):
    rows = spark.createDataFrame([], "value int")
    assert number_rows(rows, "value", name="n").collect() == []
