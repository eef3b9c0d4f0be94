"""Rankings with ties, nulls and groups."""

from linkledger.operators.ranking import dense_top, top_with_ties

ROWS = [("a", "x", 3), ("b", "x", 3), ("c", "x", 2), ("d", "y", 1), ("e", "y", None), ("f", None, 2),
        ("g", None, 2), ("a", "x", 3), ("h", "z", None)]


def _names(df) -> list:
    return sorted(r["name"] for r in df.collect())


def test_ties_nulls_and_groups(spark):
    df = spark.createDataFrame(ROWS, "name string, part string, n long")
    assert _names(top_with_ties(df, "n")) == ["a", "a", "b"]
    assert _names(top_with_ties(df, "n", ["part"])) == ["a", "a", "b", "d", "f", "g", "h"]
    got = {(r["name"], r["rank"]) for r in dense_top(df, "n", 2).collect()}
    assert got == {("a", 1), ("b", 1), ("c", 2), ("f", 2), ("g", 2)}
    assert _names(top_with_ties(df.where("n is null"), "n")) == ["e", "h"]
    assert top_with_ties(df.limit(0), "n").collect() == []


def test_tied_rows_stay_in_their_partitions(spark):
    tied = spark.range(20000).selectExpr("id", "7L as n")
    left = top_with_ties(tied.repartition(8, "id"), "n")
    sizes = left.selectExpr("spark_partition_id() as p").groupBy("p").count().collect()
    assert sum(r["count"] for r in sizes) == 20000 and max(r["count"] for r in sizes) < 20000
