"""The archive store on small zip files; all of their content is made up for the test."""

import zipfile

import pytest

from parcelflow.plans.archive_store import ArchiveStore

LAYOUT = [("ZAsmt", "utMain", 0, "RowID", "varchar"), ("ZAsmt", "utMain", 1, "PropertyZip", "varchar"),
          ("ZAsmt", "utPool", 0, "RowID", "varchar"), ("ZTrans", "utMain", 0, "TransId", "bigint")]


def layout(spark, rows=LAYOUT):
    return spark.createDataFrame(rows, "family string, TableName string, position int, FieldName string, DateType string")


def archive(folder, name, main, deeds=b"", sep="\\"):
    folder.mkdir(exist_ok=True)
    with zipfile.ZipFile(folder / name, "w") as zf:
        zf.writestr(f"ZAsmt{sep}Main.txt", main)
        zf.writestr(f"ZTrans{sep}Main.txt", deeds)
        zf.writestr("readme.txt", "not a table")
    return str(folder / name)


def rows(df):
    return [tuple(r) for r in df.collect()]


def main(store):
    return [r[:2] for r in rows(store.tables()["asmt_main"].orderBy("_ord"))]


def test_corrected_archives_replace_their_own_rows(spark, tmp_path):
    store = ArchiveStore(spark, str(tmp_path / "staged"), layout(spark))
    assert main(store) == [] and rows(store.counts()) == []
    first = [archive(tmp_path / "1", "b.zip", b"r1|02134\nr2|33101\n", b"1\r\n2x\r\n"), archive(tmp_path / "1", "c.zip", b"s1|33101\n\n", b"7\r\n")]
    assert store.deliver(first) == ["b.zip", "c.zip"]
    assert main(store) == [("r1", "02134"), ("r2", "33101"), ("s1", "33101")]
    assert [bytes(r.line) for r in store.quarantine().collect()] == [b"2x\r"]

    # The same content under the other spelling of member names is no change.
    assert store.deliver([archive(tmp_path / "2", "b.zip", b"r1|02134\nr2|33101\n", b"1\r\n2x\r\n", sep="/")]) == []
    assert store.deliver(first) == []

    again = archive(tmp_path / "3", "b.zip", b"r9|02134\nr2|02134\nr2|02134\n", sep="/")
    assert store.deliver([again, archive(tmp_path / "3", "a.zip", b"t1|90210\n")]) == ["a.zip", "b.zip"]
    assert main(store) == [("r9", "02134"), ("r2", "02134"), ("r2", "02134"), ("s1", "33101"), ("t1", "90210")]
    assert rows(store.tables()["trans_main"].select("TransId")) == [(7,)] and rows(store.quarantine()) == []
    assert rows(store.catalogue().orderBy("region")) == [("02134", 3), ("33101", 1), ("90210", 1)]
    assert sorted(rows(store.counts())) == [
        ("a.zip", "ZAsmt\\Main.txt", 1, 0, 1, 0), ("a.zip", "ZTrans\\Main.txt", 0, 0, 0, 0),
        ("b.zip", "ZAsmt\\Main.txt", 3, 0, 3, 0), ("b.zip", "ZTrans\\Main.txt", 0, 0, 0, 0),
        ("c.zip", "ZAsmt\\Main.txt", 2, 1, 1, 0), ("c.zip", "ZTrans\\Main.txt", 1, 0, 1, 0)]


def test_catalogue_changes_follow_each_delivery(spark, tmp_path):
    store = ArchiveStore(spark, str(tmp_path / "staged"), layout(spark))
    assert rows(store.catalogue_changes()) == []
    b = archive(tmp_path / "1", "b.zip", b"r1|02134\nr2|33101\nr3|\n")
    store.deliver([b, archive(tmp_path / "1", "a.zip", b"s1|33101\n")])
    store.deliver([b])  # the third delivery changes nothing
    store.deliver([archive(tmp_path / "2", "b.zip", b"r1|02134\nr4|02134\nr5|90210\n")])
    store.deliver([archive(tmp_path / "3", "a.zip", b"")])
    assert sorted(rows(store.catalogue_changes()), key=str) == [
        (1, "a.zip", "33101", 0, 1),
        (2, "b.zip", "02134", 0, 1), (2, "b.zip", "33101", 1, 2), (2, "b.zip", None, 0, 1),
        (4, "b.zip", "02134", 1, 2), (4, "b.zip", "33101", 2, 1), (4, "b.zip", "90210", 0, 1), (4, "b.zip", None, 1, 0),
        (5, "a.zip", "33101", 1, 0)]
    assert sorted(rows(store.catalogue())) == [("02134", 2), ("90210", 1)]


def test_a_stopped_delivery_is_not_seen(spark, tmp_path, monkeypatch):
    store = ArchiveStore(spark, str(tmp_path / "staged"), layout(spark))
    path = archive(tmp_path / "1", "b.zip", b"r1|02134\n")
    with monkeypatch.context() as stopped:
        write = ArchiveStore._write
        stopped.setattr(ArchiveStore, "_write", lambda self, df, name: write(self, df, name) if name != "counts" else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.deliver([path])
    assert main(store) == []
    assert store.deliver([path]) == ["b.zip"]
    assert main(store) == [("r1", "02134")]
