"""Connected components of link tables, on small graphs that the test builds."""

from filmlake.operators.components import component_labels


def _labels(spark, links):
    return {r.node: r.component for r in component_labels(spark.createDataFrame(links, "x long, y long")).collect()}


def test_a_long_chain_folds_into_one_component(spark):
    chain = [(i * 17 % 41, (i + 1) * 17 % 41) for i in range(40)]
    assert _labels(spark, chain) == dict.fromkeys(range(41), 0)


def test_separate_parts_repeats_nulls_and_loops(spark):
    links = [(5, 3), (3, 5), (5, 3), (9, 8), (7, 7), (None, 1), (8, 10), (2, None)]
    assert _labels(spark, links) == {3: 3, 5: 3, 8: 8, 9: 8, 10: 8}


def test_no_links(spark):
    assert _labels(spark, []) == {}
