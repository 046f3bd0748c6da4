import datetime as dt

import pytest

from larder.sources import multiline_extracts
from larder.sources.multiline_extracts import load_multiline_extracts, read_loaded

AT = dt.datetime(2000, 1, 3, 2, 0, 0)
COLUMNS = ["customerID", "addressLabel", "postalCode"]
# Made-up records, written as the file must spell them and as they must be read.
RECORDS = [
    ('A,"Firma ""Nord""\nc/o  Ähre\\\n\n Weg 1 ",01234', ("A", 'Firma "Nord"\nc/o  Ähre\\\n\n Weg 1 ', "01234")),
    (" B ,\\n x  , 007 ", (" B ", "\\n x  ", " 007 ")),
    ('C,"",NULL', ("C", None, None)),
    ('D,"\r\n,\r",""', ("D", "\r\n,\r", None)),
    ('A,"\'one\'\t",NULLS', ("A", "'one'\t", "NULLS")),
]


def write(folder, name, records, header=",".join(COLUMNS)):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes("\n".join([header, *records, ""]).encode())


def loaded(spark, target):
    return sorted(map(tuple, read_loaded(spark, target).collect()), key=str)


def test_every_character_survives(spark, tmp_path):
    target = str(tmp_path / "raw")
    write(tmp_path / "csv", "a.csv", [text for text, _ in RECORDS] * 2)
    write(tmp_path / "csv", "b.csv", [])
    write(tmp_path / "csv", "c.csv", [RECORDS[0][0]])
    write(tmp_path / "csv", "d.csv", ["A,one field too few"])
    write(tmp_path / "csv", "e.csv", ['A,"never closed\n,1'])
    write(tmp_path / "csv", "f.csv", ["1"], header="other")
    report = load_multiline_extracts(spark, str(tmp_path / "csv"), target, COLUMNS, AT).collect()
    assert [(r["file_name"], r["rows_stored"], r["status"]) for r in report] == [
        ("a.csv", 10, "loaded"), ("b.csv", 0, "loaded"), ("c.csv", 1, "loaded"), ("d.csv", None, "failed"), ("e.csv", None, "failed"),
        ("f.csv", None, "failed")]
    expected = [(*row, AT) for _, row in RECORDS] * 2 + [(*RECORDS[0][1], AT + dt.timedelta(seconds=2))]
    assert loaded(spark, target) == sorted(expected, key=str)


def test_a_count_that_differs_keeps_the_previous_table(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "raw")
    write(tmp_path / "csv", "a.csv", ["A,x,1"])
    load_multiline_extracts(spark, str(tmp_path / "csv"), target, COLUMNS, AT)
    before = loaded(spark, target)
    publish = multiline_extracts.store.publish_version
    monkeypatch.setattr(multiline_extracts.store, "publish_version", lambda df, root: publish(df.limit(0), root))
    with pytest.raises(RuntimeError, match="counts differ"):
        load_multiline_extracts(spark, str(tmp_path / "csv"), target, COLUMNS, AT)
    assert loaded(spark, target) == before
