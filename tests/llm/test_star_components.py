"""Star contraction against a plain search, on made-up links."""

from linkledger.llm.star_components import components


def test_chain_stars_and_odd_links(spark):
    chain = [(i * 7 % 31, (i + 1) * 7 % 31) for i in range(30)]
    links = chain + [(100, 103), (102, 100), (100, 103), (200, 200), (None, 5), (300, None)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(31)] + [(100, 100), (102, 100), (103, 100)]
