"""Text exports: well-formed lines become typed rows, all others are quarantined with their text."""

from reelrank.sources import exports


def test_malformed_lines_are_quarantined(spark, tmp_path):
    texts = {
        "ratings": b"1::2::5::1600000000\n1::2::::\r\n-1::02::5::7\r1::2:5::7\n1:: 2::5::7\n\n1::2::99999999999::7\n::2::5::7",
        "movies": 'é::x::y\n3::"Tea" for two ::\n4::A::B::C\n5:::A::B'.encode("latin-1"),
        "viewers": b"1::M::25::::00501\n2::F::x::1::\n",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text)
    found = exports.load_exports(spark, str(tmp_path), f"{tmp_path}/out", encoding="ISO-8859-1")
    loaded = {row.line: row.fields for row in found.where("loaded").collect()}
    assert loaded == {
        "1::2::5::1600000000": ["1", "2", "5", "1600000000"],
        "1::2::::": ["1", "2", None, None],
        "-1::02::5::7": ["-1", "02", "5", "7"],
        '3::"Tea" for two ::': ["3", '"Tea" for two ', ""],
        "5:::A::B": ["5", ":A", "B"],
        "1::M::25::::00501": ["1", "M", "25", None, "00501"],
    }
    bad = {tuple(row) for row in spark.read.parquet(f"{tmp_path}/out/quarantine").select("export", "line").collect()}
    assert bad == {
        *[("ratings", line) for line in ("1::2:5::7", "1:: 2::5::7", "", "1::2::99999999999::7", "::2::5::7")],
        ("movies", "é::x::y"),
        ("movies", "4::A::B::C"),
        ("viewers", "2::F::x::1::"),
    }
    assert {tuple(row) for row in spark.read.parquet(f"{tmp_path}/out/movies").collect()} == {(3, '"Tea" for two ', ""), (5, ":A", "B")}
    assert spark.read.parquet(f"{tmp_path}/out/ratings").schema == exports.EXPORTS["ratings"]
