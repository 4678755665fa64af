from plantline.plans.dimensions import build_dim_defect_type, sync_dim_line

LINES = "line_id long, name string, area string"


def test_line_merge_keeps_keys_and_process_type(spark):
    first = spark.createDataFrame([(7, "COS Assembly 07", "A"), (3, "Pasting 03", None)], LINES)
    dim, stats = sync_dim_line(first, None)
    d = {r.line_src_id: r for r in dim.collect()}
    assert (d[3].line_id, d[7].line_id) == (1, 2)
    assert d[7].process_type == "ASSEMBLY" and d[7].line_code == "L07"
    assert stats.first().inserted == 2
    dim = spark.createDataFrame(dim.collect(), dim.schema)
    # rename line 7, drop line 3 from the source, add line 12
    second = spark.createDataFrame([(7, "Formation Bay", "B"), (12, "Final Test", None)], LINES)
    merged, stats = sync_dim_line(second, dim)
    m = {r.line_src_id: r for r in merged.collect()}
    assert m[7].line_id == 2 and m[7].process_type == "ASSEMBLY" and m[7].line_name == "Formation Bay"
    assert m[3].line_name == "Pasting 03"
    assert m[12].line_id == 3
    st = stats.first()
    assert (st.inserted, st.updated) == (1, 1)
    again, stats2 = sync_dim_line(second, spark.createDataFrame(merged.collect(), merged.schema))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    assert stats2.first().inserted == 0


def test_defect_tree_depth_loops_and_leaves(spark):
    rows = [
        ("A", None, "root", None, "X"), ("A1", "A", "mid", None, "X"), ("A1a", "A1", "leaf", 3, "X"),
        ("A1b", "A1", "leaf", 4, "X"), ("B", None, "root", None, "Y"), ("B1", "B", "leaf", 5, "Y"),
        ("L1", "L2", "loop", 1, None), ("L2", "L1", "loop", 1, None), ("M1", "MISSING", "orphan", 2, None),
        ("S", "S", "self", 1, None),
    ]
    df = spark.createDataFrame(rows, "defect_code string, parent_code string, description string, severity long, "
                                     "category string")
    d = {r.defect_code: r for r in build_dim_defect_type(spark, df).collect()}
    assert [d[c].hierarchy_level for c in ("A", "A1", "A1a", "B1")] == [1, 2, 3, 2]
    assert d["A1a"].parent_defect_id == d["A1"].defect_id
    assert all(d[c].hierarchy_level is None and d[c].parent_defect_id is None for c in ("L1", "L2", "M1", "S"))
    assert [d[c].is_leaf for c in ("A", "A1", "A1a", "B1", "M1")] == ["N", "N", "Y", "Y", "Y"]
    # ids follow (level, code) with unresolved rows last
    order = sorted(d.values(), key=lambda r: r.defect_id)
    assert [r.defect_code for r in order][:3] == ["A", "B", "A1"]
    assert {r.defect_code for r in order[-4:]} == {"L1", "L2", "M1", "S"}
