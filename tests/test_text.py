"""Text edge lists: number layout and write-then-read round trip."""

from holdnet.plans.graph import export_relation_graph_text, load_stake_graph_text
from holdnet.sources.text import edge_lines, parse_graph_text, read_graph_text, write_graph_text


def test_weight_layout(spark):
    rows = [(1, 2, 0.5), (3, 4, 106.0), (5, 6, 0.001), (7, 8, 9999999.5), (9, 10, 0.0826), (11, 12, 1.0 / 3)]
    df = spark.createDataFrame(rows, "src long, dst long, weight double")
    lines = [r.line for r in edge_lines(df).collect()]
    assert lines[:5] == ["1 2 0.5", "3 4 106.0", "5 6 0.001", "7 8 9999999.5", "9 10 0.0826"]
    assert float(lines[5].split(" ")[2]) == 1.0 / 3


def test_round_trip_and_rerun_replaces(spark, tmp_path):
    rows = [(1, 2, 0.5), (1, 2, 0.5), (123456789012345, 3, 0.25)]
    df = spark.createDataFrame(rows, "src long, dst long, weight double")
    path = str(tmp_path / "edges")
    write_graph_text(df, path)
    write_graph_text(df, path)
    back = parse_graph_text(read_graph_text(spark, path))
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_space_separated_readers(spark, tmp_path):
    import pytest

    from holdnet.sources.text import read_space_separated

    # Made-up edge file with a short line and a non-numeric id.
    path = tmp_path / "rel.txt"
    path.write_text("1 2 100\n3 4 101\n5 6\nx 7 100\n8 9 1.5\n")
    rows = read_space_separated(spark, str(path), "relations", on_bad="drop").collect()
    assert sorted(map(tuple, rows)) == [(1, 2, 100), (3, 4, 101)]
    with pytest.raises(ValueError):
        read_space_separated(spark, str(path), "relations")
    good = tmp_path / "stakes.txt"
    good.write_text("1 2 0.5\n2 3 106.0\n")
    assert read_space_separated(spark, str(good), "stakes").count() == 2
    # Made-up shares that are no usable decimal text.
    good.write_text("1 2 0.5\n1 2 NaN\n1 2 -3\n1 2 0.5d\n1 2 Infinity\n1 2\n")
    assert [tuple(r) for r in read_space_separated(spark, str(good), "stakes", on_bad="drop").collect()] == [(1, 2, 0.5)]
    ids = tmp_path / "ids.txt"
    ids.write_text("7 100\n8 101\n9\n")
    assert sorted(map(tuple, read_space_separated(spark, str(ids), "vertices", on_bad="drop").collect())) == [(7, 100), (8, 101)]


def test_relation_graph_export_replaces(spark, tmp_path):
    nodes = spark.createDataFrame([(1, 100), (1, 100), (2, 101), (3, 102), (4, None)], "id long, type_code int")
    relations = spark.createDataFrame([(2, 1, 101), (2, 1, 101), (1, 9, 100), (1, 3, 7)], "src long, dst long, rel int")
    for _ in range(2):
        rows = export_relation_graph_text(spark, nodes, relations, str(tmp_path / "graph")).collect()
        assert sorted(map(tuple, rows)) == [
            *[("edges", line) for line in ("1 9 100", "2 1 101", "2 1 101")],
            *[("vertices", line) for line in ("1 1", "2 2", "3 3", "4 0")],
        ]


def test_stake_graph_from_text(spark, tmp_path):
    # Made-up delivery with repeated ids and unusable shares.
    (tmp_path / "ids.txt").write_text("1\n1\n2\n")
    (tmp_path / "stakes.txt").write_text("1 2 0.5\n1 2 0.5\n7 1 1.0E-4\n1 2 106.0\n1 2\n1 2 NaN\n1 2 -0.5\n1 2 0.5d\nx 2 1\n")
    good, bad = load_stake_graph_text(spark, str(tmp_path / "ids.txt"), str(tmp_path / "stakes.txt"))
    assert sorted(map(tuple, good.collect()), key=repr) == [
        (1, 2, 0.5, 1, 1), (1, 2, 0.5, 1, 1), (1, 2, 106.0, 1, 1), (7, 1, 0.0001, None, 1)
    ]
    assert dict(map(tuple, bad.collect())) == {
        "1 2": "no_weight",
        "1 2 NaN": "weight_not_a_number",
        "1 2 0.5d": "weight_not_a_number",
        "1 2 -0.5": "negative_weight",
        "x 2 1": "bad_id",
    }
