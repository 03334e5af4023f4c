from parcelflow.operators.graph import connected_components, connected_parcels


def test_long_chain_is_one_group(spark):
    rows = [(d, p) for d in range(200) for p in (d + 1, d + 2)]
    deeds = spark.createDataFrame(rows, "TransId long, ImportParcelID long")
    got = connected_parcels(deeds).collect()
    assert len(got) == 201 and {(r.group_id, r.group_size) for r in got} == {(1, 201)}


def test_components_of_mixed_links(spark):
    edges = [(5, 5), (9, 2), (2, 9), (7, 9), (30, 20), (20, 10), (None, 3), (40, 41), (40, 41)]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert {tuple(r) for r in got.collect()} == {
        (5, 5), (2, 2), (9, 2), (7, 2), (10, 10), (20, 10), (30, 10), (40, 40), (41, 40)}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
