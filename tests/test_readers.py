"""Text readers: dump lines, pipe names, graph files, rating text."""

from tastebud.operators import graph as g
from tastebud.sources import dumps, ratings_text


def test_read_dump_lines_numbers_in_file_order(spark, tmp_path):
    # Made-up dump files for the test.
    a, b = tmp_path / "part-a.json", tmp_path / "part-b.json"
    a.write_text("\n".join(f'{{"business_id": "a{k}"}}' for k in range(50)) + "\n")
    b.write_text("\n".join(f'{{"business_id": "b{k}"}}' for k in range(30)) + "\n\n")
    lines = dumps.read_dump_lines(spark, str(tmp_path))
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert [n for n, _ in got] == list(range(81))
    assert got[0][1] == '{"business_id": "a0"}' and got[50][1] == '{"business_id": "b0"}' and got[80][1] == ""
    assert dumps.parse_businesses(lines).count() == 80
    assert dumps.business_quarantine(lines).first().reason == "not_json"


def test_read_item_names_text(spark, tmp_path):
    # Made-up names file for the test.
    (tmp_path / "names").write_text('1| "Blue Kettle"\n2| "A | B"\nx| bad\n3|\n4 no pipe\n')
    got = {r.item_id: r.name for r in ratings_text.read_item_names_text(spark, str(tmp_path / "names")).collect()}
    assert got == {1: ' "Blue Kettle"', 2: ' "A | B"', 3: ""}


def test_read_graph_files(spark, tmp_path):
    # Made-up graph files for the test, one broken edge line.
    (tmp_path / "v").write_text("1\n2\n99\n")
    (tmp_path / "e").write_text("1,10,5\n1,10,4\n2,11,\nbad,1,1\n")
    v, r = ratings_text.read_graph_files(spark, str(tmp_path / "v"), str(tmp_path / "e"))
    verts, edges = g.build_graph(v, r)
    assert sorted(x.vertex_id for x in verts.collect()) == [1, 2, 10, 11, 99]
    assert edges.count() == 3
    d = {x.vertex_id: x.in_degree for x in g.degrees(verts, edges).collect()}
    assert d[10] == 2 and d[11] == 1 and d[99] == 0


def test_rating_text_rejects(spark, tmp_path):
    # Made-up rating lines for the test, several malformed.
    (tmp_path / "r").write_text("1 10 4.0 100\n2\t11\t3.5\n3 12 NA 5\n4 x 3.0\nfirst line only\n5 13 2.0 1 9\n")
    good, bad = ratings_text.read_rating_text(spark, str(tmp_path / "r"))
    assert sorted(tuple(x) for x in good.collect()) == [(1, 10, 4.0, 100), (2, 11, 3.5, None)]
    assert sorted(x.reason for x in bad.collect()) == ["bad_id", "bad_id", "bad_stars", "field_count"]
